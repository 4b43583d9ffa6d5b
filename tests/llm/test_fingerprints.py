"""Differences read from sketches against sets of paragraphs."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlens.llm import fingerprints as fp

PARAGRAPHS = st.lists(st.sampled_from([b"one.\n", b"two!\n", b"three?\n", b"4\n", b"\n", b"long " * 30]), max_size=40)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(PARAGRAPHS, PARAGRAPHS), max_size=4))
def test_the_differing_paragraphs_are_recovered(pairs):
    texts = [[b"".join(side) for side in pair] for pair in pairs]
    before, after = (fp.paragraph_digests([t[i] for t in texts]) for i in (0, 1))
    found = fp.differing(before, after, cells=3)
    for a, b, (removed, added), (first, second) in zip(before, after, found, texts):
        assert set(removed.tolist()) == set(a.tolist()) - set(b.tolist()) and set(added.tolist()) == set(b.tolist()) - set(a.tolist())
        counts = Counter(fp.PARAGRAPH.findall(first)), Counter(fp.PARAGRAPH.findall(second))
        assert len(removed) == (counts[0] - counts[1]).total() and len(added) == (counts[1] - counts[0]).total()


@given(st.binary(max_size=300))
def test_paragraphs_cover_the_text(text):
    assert b"".join(fp.PARAGRAPH.findall(text)) == text


def test_versions_of_documents(spark):
    rng = random.Random(6)
    lines = [" ".join(rng.choice("abcdefgh") * 3 for _ in range(8)) for _ in range(3000)]
    whole = "\n".join(lines)
    rows = [(1, "x\ny\nz", "x\ny\nw", None), (1, "x\ny\nz", "x\ny\nz", "x"), (None, None, "", "y"), (4, whole, whole.replace(lines[7], "new"), whole[: len(whole) // 2]),
            (5, "Ж" * 100_000 + " " * 100_000, "", "Ж")]
    df = spark.createDataFrame(rows, "doc_id long, text string, edited string, added string")
    got = fp.compare_versions(df, "text", ["edited", "added"], rows=2).collect()
    assert [r.doc_id for r in got] == [1, 1, None, 4, 5]
    assert got[0].edited_likeness == 0.5 and len(got[0].edited_removed) == len(got[0].edited_added) == 1 and got[0].added_likeness == 0
    assert got[1].edited_likeness == 1 and got[1].text_fingerprint == got[1].edited_fingerprint == got[0].text_fingerprint != got[0].edited_fingerprint
    assert got[2].edited_likeness == 1 and got[2].added_likeness == 0 and set(got[2].text_fingerprint) == {"0"}
    assert got[3].edited_likeness > 0.99 and 0.45 < got[3].added_likeness < 0.55
    assert all(len(r.text_fingerprint) == 9 * 32 for r in got)
    assert fp.compare_versions(df.limit(0), "text", ["edited"]).count() == 0
