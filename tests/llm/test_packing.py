"""Token pieces against the reference tokenizer, and packing against its bounds."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketlens.llm import packing

FOLDER = Path(os.environ["TOKENIZER_DIR"])
RANKS = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes()
ENCODER = packing.Encoder(RANKS, most=50)
REFERENCE = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))


@settings(max_examples=400, deadline=None)
@given(st.text(st.sampled_from("aé's 1\n\t. 　\x1c\x85 "), max_size=25) | st.text(max_size=25))
@example("x   y")
@example("a  b c\n d \x1c e")
def test_ids_equal_the_reference(text):
    ids = REFERENCE.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == ids


def test_long_runs_of_one_character():
    for text in ("a" + " " * 1_000_000 + "b", "\n" * 1_000_000, "x" * 300_000 + "\t" * 10_000 + " y  z", " " * 9_999 + "\u3000", "7" * 300_000):
        assert np.frombuffer(ENCODER.encode(text), "<u4").tolist() == REFERENCE.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_is_valid_and_not_below_the_bound(sizes):
    sizes = np.array(sizes, dtype=np.int64)
    bins, offsets, free = packing.best_fit_decreasing(sizes, 20)
    used = np.bincount(bins, weights=sizes, minlength=len(free)) if len(sizes) else np.zeros(0)
    assert (used + free == 20).all() and (free >= 0).all()
    assert -(-int(sizes.sum()) // 20) <= packing.least_bins(sizes, 20) <= len(free)


def test_bound_counts_sizes_that_cannot_share_a_bin():
    assert packing.least_bins(np.array([11, 11, 11, 2]), 20) == 3


def test_every_document_is_placed_whole(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["one", "two", "Três", "4"]) for _ in range(rng.choice((3, 20, 150))))) for i in range(400)]
    rows += [(400, None), (401, ""), (7, rows[7][1]), (None, "no id")]
    df = spark.createDataFrame([(*r, 9) for r in rows], "doc_id long, text string, length int")
    pieces = packing.token_pieces(df, RANKS, 64)
    got = packing.pack(pieces, 64, group_rows=100).collect()
    places, parts = defaultdict(list), defaultdict(list)
    for r in got:
        places[r.sequence_id].append((r.offset, r.length))
        parts[r.doc_id].append(r)
    for place in places.values():
        end = 0
        for offset, length in sorted(place):
            assert offset == end
            end += length
        assert end <= 64
    for doc_id, text in rows[:402]:
        ids = [*REFERENCE.encode(text or "", add_special_tokens=False).ids, 0]
        own = sorted({(r.piece, r.start, r.length, r.ids_crc32) for r in parts[doc_id]})
        assert [p[0] for p in own] == list(range(-(-len(ids) // 64))) and all(p[2] == 64 for p in own[1:])
        for _, start, length, crc in own:
            assert zlib.crc32(np.array(ids[start : start + length], "<u4").tobytes()) == crc
    in_one_group = packing.best_fit_decreasing(np.array([r.length for r in got]), 64)[2]
    assert len(places) <= len(in_one_group) + 2
    assert sum(r.length for r in got) == sum(r.length for r in pieces.collect())
    assert packing.pack_documents(df.limit(0), RANKS).count() == 0
