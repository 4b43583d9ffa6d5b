"""The paged API source, served from made-up page files instead of a network."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import defaultdict

import duckdb
import pytest

from marketlens.functions.exprs import NUMBER
from marketlens.plans.loads import ingest_from_api, market_api_pages_job, scheduled_ingest_runs_job
from marketlens.schema import RAW_QUOTE_KEYS
from tests.conftest import data_dir, same_multiset


class FileTransport:
    """Serves page N from ``<folder>/page-N.json``; a missing file is a 503."""

    def __init__(self, folder: str):
        self.folder = folder

    def __call__(self, url, params, timeout):
        path = os.path.join(self.folder, f"page-{params['page']}.json")
        if not os.path.exists(path):
            return 503, '{"error":"service temporarily unavailable"}' + " " * 300
        with open(path) as fh:
            return 200, fh.read()


def write_pages(folder: str) -> None:
    # Made-up API objects: extra keys, a null symbol, a text number and a missing key.
    page1 = [
        {"id": "alpha", "symbol": "btc", "name": "Alpha", "current_price": 10, "market_cap": 1e9,
         "market_cap_rank": 1, "roi": {"times": 2}, "price_change_percentage_24h": 1.5},
        {"id": "beta", "symbol": None, "name": "Beta", "current_price": "2.5", "market_cap": 5e8,
         "market_cap_rank": 2},
    ]
    page2 = [{"symbol": "gam", "current_price": 1, "market_cap_rank": 3}]
    for n, page in ((1, page1), (2, page2)):
        with open(os.path.join(folder, f"page-{n}.json"), "w") as fh:
            json.dump(page, fh, indent=2)


def plainly_landed(folder: str):
    """The records of complete cycles, worked out page by page."""
    cycles = defaultdict(lambda: defaultdict(list))
    for at, page, *answer in duckdb.sql(f"SELECT cycle_at, page, attempt, status_code, body, received_at FROM '{folder}/api_responses.parquet'").fetchall():
        cycles[at][page].append(answer)
    for pages in cycles.values():
        rows, stamps = [], []
        try:
            for answers in pages.values():
                _, _, body, received = min(a for a in answers if a[1] == 200)
                stamps.append(received)
                objects = json.loads(body)
                assert isinstance(objects, list)
                for o in objects:
                    text = [("unknown" if o.get("id") is None else o["id"]), (o.get("symbol") or "").upper(), ("unknown" if o.get("name") is None else o["name"])]
                    numbers = {}
                    for key in RAW_QUOTE_KEYS:
                        if key not in ("id", "symbol", "name"):
                            value = o.get(key)
                            assert value in (None, "") or re.match(NUMBER, str(value))
                            numbers[key] = int(float(value or 0)) if key == "market_cap_rank" else float(value or 0)
                    rows.append((*text, *numbers.values()))
        except (ValueError, TypeError, AssertionError, AttributeError):
            continue
        yield from ((*r, max(stamps).replace(microsecond=0, tzinfo=None)) for r in rows)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_recorded_cycles_land_whole_or_not_at_all(spark, name):
    if os.path.isdir(data_dir(name)):
        want = list(plainly_landed(data_dir(name)))
        assert same_multiset(market_api_pages_job(spark, data_dir(name)).collect(), want) and want


def plain_runs(folder: str):
    """How each run ends, worked out cycle by cycle."""
    landed = defaultdict(list)
    for row in plainly_landed(folder):
        landed[row[-1]].append(row)
    cycles = defaultdict(lambda: defaultdict(list))
    for at, page, *answer in duckdb.sql(f"SELECT cycle_at, page, attempt, status_code, body, received_at FROM '{folder}/api_responses.parquet'").fetchall():
        cycles[at][page].append(answer)
    newest = None
    for at, pages in sorted(cycles.items()):
        answers = {page: min((a for a in tries if a[1] == 200), default=None, key=lambda a: a[0]) for page, tries in pages.items()}
        stamp = None if None in answers.values() else max(a[3] for a in answers.values()).replace(microsecond=0, tzinfo=None)
        if stamp in landed:
            newest = max(newest or stamp, stamp)
            yield at.replace(tzinfo=None), "loaded", len(landed[stamp]), newest
        else:
            empty = stamp is not None and all((a[2] or "").strip() == "[]" for a in answers.values())
            yield at.replace(tzinfo=None), "empty" if empty else "failed", 0, newest


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_run_is_reported(spark, name):
    if os.path.isdir(data_dir(name)):
        got = sorted(scheduled_ingest_runs_job(spark, data_dir(name)).collect())
        assert [tuple(r)[:4] for r in got] == list(plain_runs(data_dir(name))) and {"failed", "loaded"} <= {r.status for r in got}
        assert all((r.failed_page is not None) == (r.status == "failed") for r in got)
