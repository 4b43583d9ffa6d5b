"""Benchmark search against a plain comparison of every window."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items, window):
    doc, hit, found = plain_words(text), set(), set()
    for item_id, item in items:
        words = plain_words(item)
        width = min(window, len(words))
        for s in range(len(words) - width + 1 if width else 0):
            for at in range(len(doc) - width + 1):
                if doc[at : at + width] == words[s : s + width]:
                    hit |= set(range(at, at + width))
                    found.add(item_id)
    return len(doc), hit, sorted(found)


texts = st.lists(st.sampled_from(["a", "B", "é", "c1", "d"]), max_size=30).map(" ".join)


@settings(max_examples=150, deadline=None)
@given(texts, st.lists(texts, max_size=4), st.integers(1, 4))
def test_search_finds_every_window(text, items, window):
    items = [(i, t) for i, t in enumerate(items)]
    line = dc.words(text.encode())
    hit, found = set(), set()
    for group in dc.compile_items([(i, t.encode()) for i, t in items], window):
        for start, held in group.search(line):
            hit |= set(range(start, start + group.length))
            found |= set(held)
    assert (len(line), hit, sorted(found)) == plain_overlap(text, items, window)


def test_overlap_of_tables_in_one_part_or_several(spark):
    items = [(1, "one two, three FOUR five"), (2, "three four"), (2, "three four"), (3, None), (None, "one two"), (4, "..."), (5, "ünder Way")]
    docs = [(1, "x One two three-four five six"), (2, None), (3, ""), (4, "\x1funder way; ÜNDER way; ünder\x00way"), (5, "nothing"), (5, "nothing"),
            (None, "three four three four")]
    documents = spark.createDataFrame([(*d, "clash") for d in docs], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for part_mb in (2, 1e-5):
        got = dc.benchmark_overlap(documents, benchmark, 3, part_mb).collect()
        as_sets = [(r.doc_id, r.n_words, {i for h in r.hits for i in range(h.start, h.end)}, r["items"]) for r in got]
        known = [i for i in items if i[0] is not None]
        assert as_sets == [(d, *plain_overlap(t, known, 3)) for d, t in docs]
    assert dc.benchmark_overlap(documents.limit(0), benchmark).count() == 0
    assert dc.benchmark_overlap(documents, benchmark.limit(0)).filter("size(hits) > 0").count() == 0
