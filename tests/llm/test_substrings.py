"""Repeated passages against a plain comparison of all windows."""

from __future__ import annotations

import random

from marketlens.llm.substrings import repeated_spans, without_repeats


def plain_kept(rows, width):
    docs = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in docs:
        for s in range(len(words) - width + 1):
            key = tuple(words[s : s + width])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    kept = []
    for i, words in docs:
        gone = set()
        for s in range(len(words) - width + 1):
            if i is not None and first[tuple(words[s : s + width])] < i:
                gone |= set(range(s, s + width))
        kept.append((i, " ".join(w.decode() for n, w in enumerate(words) if n not in gone), len(words), len(gone)))
    return sorted(kept, key=repr)


def made_up_rows():
    """Invented texts that share passages, with copies, repeats inside a text, nulls and equal ids."""
    rng = random.Random(11)
    word = lambda: rng.choice("abcdefghij") + rng.choice(["", "é", "X"])
    passages = [[word() for _ in range(rng.randint(3, 30))] for _ in range(12)]
    rows = []
    for i in range(150):
        line = []
        for _ in range(rng.randint(0, 6)):
            line += rng.choice(passages) if rng.random() < 0.6 else [word() for _ in range(rng.randint(1, 12))]
        rows.append((rng.randrange(120), " ".join(line)))
    return [*rows, rows[5], rows[5], (500, None), (501, ""), (None, rows[7][1]), (502, "z " * 60), (503, "z " * 40), (504, "\tz\n" * 9)]


def test_matches_comparison_of_all_windows(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, repeats int").repartition(5)
    for width in (5, 13):
        got = without_repeats(repeated_spans(df, width, filter_mb=1)).collect()
        assert sorted(map(tuple, got), key=repr) == plain_kept(rows, width)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(repeated_spans(empty, filter_mb=1)).count() == 0
