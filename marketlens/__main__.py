"""Run one job from the command line.

    python -m marketlens list
    python -m marketlens top_market_cap /data/market --show 10
    python -m marketlens breadth_history /data/market --out /data/out/breadth
    python -m marketlens ingest '/data/landing/*/*.json' --out /data/market --once
    python -m marketlens fetch https://api.example.com/markets --out /data/market --pages 4

A job is any ``*_report`` or ``*_job`` function of ``marketlens.plans``,
named without its suffix. ``--out`` writes the result as Parquet; otherwise
the first ``--show`` rows are printed.

``ingest`` loads landed files into the history, snapshot and dashboard tables
under ``--out``: every ten minutes until stopped, or with ``--once`` what has
landed so far. Started again with the same ``--out``, it goes on where it stopped.

``fetch`` does the same for cycles that it fetches itself from the market API. A run
that fails is reported, keeps the tables as they are and doesn't stop later runs.
"""

from __future__ import annotations

import argparse
import sys
import time
from collections.abc import Callable

from marketlens.plans import loads, reports
from marketlens.session import local_session, use_utc
from marketlens.streaming.ingest import IngestPaths, start_ingest


def jobs() -> dict[str, Callable]:
    found = {}
    for module in (reports, loads):
        for name in dir(module):
            for suffix in ("_report", "_job"):
                if name.endswith(suffix):
                    found[name[: -len(suffix)]] = getattr(module, name)
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the Parquet tables, the landed files' pattern, or the API's address")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--cores", default="*", help="local cores when no cluster is configured")
    parser.add_argument("--once", action="store_true", help="ingest what has landed, or fetch one cycle, then stop")
    parser.add_argument("--pages", type=int, default=1, help="pages to fetch per cycle")
    args = parser.parse_args(argv)
    known = jobs()
    if args.job == "list":
        for name, fn in known.items():
            first = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:28s} {first}")
        return 0
    if args.job == "ingest":
        if not args.data_dir or not args.out:
            parser.error("ingest needs the pattern of the landed files and --out")
        spark = local_session(args.cores)
        use_utc(spark)
        paths = IngestPaths.under(args.out, with_panels=True)
        start_ingest(spark, args.data_dir, paths, available_now=args.once).awaitTermination()
        return 0
    if args.job == "fetch":
        if not args.data_dir or not args.out:
            parser.error("fetch needs the address of the market API and --out")
        spark = local_session(args.cores)
        while True:
            loads.ingest_from_api(spark, args.data_dir, args.out, args.pages).show(truncate=False)
            if args.once:
                return 0
            time.sleep(600 - time.time() % 600)
    if args.job not in known or not args.data_dir:
        parser.error(f"unknown job or missing data_dir; try 'list' ({len(known)} jobs)")
    spark = local_session(args.cores)
    result = known[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
