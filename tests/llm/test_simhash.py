"""Near-duplicate grouping against a plain comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import simhash


def plain_fingerprint(text: str | None, width: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [words[i : i + width] for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    part = {i: i for i in prints}
    for _ in prints:
        before = dict(part)
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                    part[a] = part[b] = min(part[a], part[b])
        if part == before:
            return part
    return part


def made_up_texts() -> list[tuple]:
    """Invented texts: copies, near copies in a chain, empty, null and very short ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 5)))
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One"), (4, "one"), (5, "Éa b"), (6, "a b c d")]
    base = [word() for _ in range(120)]
    for i in range(7, 40):
        base = [w if rng.random() > 0.01 else word() for w in base]
        rows.append((i, " ".join(base)))
    rows += [(i, " ".join(word() for _ in range(30))) for i in range(40, 60)]
    return [*rows, (60, rows[10][1]), (60, rows[10][1])]


def test_matches_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumnRenamed("doc_id", "doc_id")
    got = simhash.near_duplicates(df, 4, 4).collect()
    prints = {i: plain_fingerprint(t, 4) for i, t in rows}
    assert {r.doc_id: r.fingerprint % 2**64 for r in got} == prints
    assert {r.doc_id: r.component_id for r in got} == plain_components(prints, 4)
    assert len(got) == len(rows)


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_missing_id_never_names_a_group(spark):
    df = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "x y z q r")], "doc_id long, text string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(df).collect()}
    assert got == {(None, 4), (4, 4), (None, None)}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 2**64 - 1), st.sets(st.integers(0, 63), max_size=6)), max_size=40),
       st.integers(0, 9))
def test_bit_sliced_pairs_are_the_near_pairs(rows, max_bits):
    rows = sorted((g, (0x1234567890ABCDEF if v % 3 else v) ^ sum(1 << b for b in flips)) for g, v, flips in rows)
    groups = np.array([g for g, _ in rows], dtype=np.int64)
    prints = np.array([v for _, v in rows], dtype=np.uint64)
    ends = np.searchsorted(groups, groups, side="right")
    got = {(int(a), int(b)) for x, y in simhash.near_pairs(prints, ends, max_bits) for a, b in zip(x, y)}
    plain = {(i, j) for i in range(len(rows)) for j in range(i + 1, len(rows))
             if groups[i] == groups[j] and (rows[i][1] ^ rows[j][1]).bit_count() <= max_bits}
    assert got == plain


@pytest.mark.parametrize("cell_rows", [3, 10_000])
def test_a_dealt_group_keeps_every_link(spark, cell_rows):
    values = [(1 << i) | (1 << 40) for i in range(20)]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    links = simhash.fingerprint_links(df, 4, cell_rows).collect()
    part = {v: v for v in values}
    for _ in values:
        for a, b in links:
            part[a] = part[b] = min(part[a], part[b])
    assert len(set(part.values())) == 1
