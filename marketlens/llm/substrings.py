"""Passages that repeat across documents, found by factoring documents against earlier text.

Every document is parsed, as in relative Lempel-Ziv compression, into factors
that already occur in a document with a smaller id, and words that do not. A
factor counts from ``window_words`` words on. The reference text is indexed in blocks:

- Each task's documents are a block of their own. Its index says which windows
  of words occur in an earlier document of the block; runs of them are factors.
- What the block cannot settle is looked up in an index of all blocks, dealt by
  the hash of the window. This also settles the windows that lie across the
  boundary of two factors.

Every window goes to the index of all blocks at most once per block, however
many copies the block holds, so popular passages stay small groups. Windows
that cannot repeat are not sent: each window names the least hash among its
shorter word sequences as its anchor, equal windows have equal anchors, and a
Bloom filter knows the anchors that more than one document has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.bloom import PACKED, CountFilter, build_filter, pack
from marketlens.llm.words import mix, range_hashes, signed, slices, split_words, texts_of

SLICE_BYTES = 1 << 20
BLOCK_WORDS = 1 << 21
SEGMENTS = 256


class Windows:
    """All windows of a run of texts: owner, first word, hash and anchor of each."""

    def __init__(self, texts: list[bytes], window_words: int):
        anchor_words = (window_words + 1) // 2
        words = split_words(texts, lower=False)
        per_text = np.maximum(words.counts() - window_words + 1, 0)
        self.owner = np.repeat(np.arange(len(texts)), per_text)
        offsets = np.cumsum(per_text) - per_text
        self.at = np.arange(len(self.owner)) - offsets[self.owner]
        first = words.first[:-1][self.owner] + self.at
        self.hash = range_hashes(words.hashes, first, first + window_words)
        starts = np.arange(max(len(words.hashes) - anchor_words + 1, 0))
        least = range_hashes(words.hashes, starts, starts + anchor_words)
        wanted, width = window_words - anchor_words + 1, 1
        while width < wanted:  # least of each run of ``wanted`` hashes, by doubling
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        self.anchor = least[first]


def shared_anchors(documents: DataFrame, window_words: int, megabytes: int) -> CountFilter:
    """A filter of the anchors that occur in more than one document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, texts in slices(batches, "text", SLICE_BYTES):
            windows = Windows(texts, window_words)
            new = np.append(True, (windows.anchor[1:] != windows.anchor[:-1]) | (windows.owner[1:] != windows.owner[:-1]))[: len(windows.at)]
            anchor, owner = windows.anchor[new], windows.owner[new]
            order = np.lexsort((owner, anchor))
            anchor, owner = anchor[order], owner[order]
            once = np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1]))[: len(anchor)]
            held.append(anchor[once])
            size += len(held[-1])
            if size >= BLOCK_WORDS:
                yield pack(*np.unique(np.concatenate(held), return_counts=True), SEGMENTS)
                held, size = [], 0
        if held:
            yield pack(*np.unique(np.concatenate(held), return_counts=True), SEGMENTS)

    return build_filter(documents.select("text").mapInArrow(run, PACKED), megabytes, SEGMENTS,
                        level=lambda counts: (counts > 1).astype(np.int64), keep_all=True)


def first_in_block(windows: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each window, the least id among the equal windows of the block."""
    order = np.lexsort((ids, windows))
    new = np.append(True, windows[order][1:] != windows[order][:-1])[: len(order)]
    least = np.empty_like(ids)
    least[order] = ids[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    return least


def repeated_spans(documents: DataFrame, window_words: int = 13, filter_mb: int = 16) -> DataFrame:
    """``(doc_id, text, repeats)``: spans of words that repeat text of a document with a smaller id.

    ``repeats`` holds ``(start, length)`` of words between ASCII white space,
    in order, possibly overlapping; null where nothing repeats. Every word inside
    a window of ``window_words`` words that also starts in a document with a
    smaller ``doc_id`` lies in a span, and no other word does. Null and short texts
    have no windows. Rows without an id are neither earlier nor later than
    others, so they keep their text and give none away; equal ids are not earlier
    than each other. Repeated rows stay; other columns are ignored.
    """
    filtered = documents.sparkSession.sparkContext.broadcast(
        shared_anchors(documents.filter("doc_id is not null"), window_words, filter_mb))
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch, texts in slices(batches, "text", SLICE_BYTES):
            windows = Windows(texts, window_words)
            anchors, at = np.unique(windows.anchor, return_inverse=True)
            keep = (filtered.value.levels(anchors) > 0)[at]
            ids, rows = batch.column("doc_id").to_numpy(), batch.column("row").to_numpy()
            owner = windows.owner[keep]
            held.append((windows.hash[keep], ids[owner], rows[owner], windows.at[keep]))
            size += len(windows.at)
            if size >= BLOCK_WORDS:
                yield settle(held)
                held, size = [], 0
        if held:
            yield settle(held)

    def settle(held: list[tuple]) -> pa.RecordBatch:
        """Factors found inside the block, and one row for each window left to the index of all blocks."""
        hashes, ids, rows, at = (np.concatenate(x) for x in zip(*held))
        known = first_in_block(hashes, ids) < ids
        k_rows, k_at, k_ids = rows[known], at[known], ids[known]
        begins = np.append(True, (k_rows[1:] != k_rows[:-1]) | (k_at[1:] != k_at[:-1] + 1))[: len(k_at)]
        starts = np.flatnonzero(begins)
        lengths = np.diff(np.append(starts, len(k_at))) + window_words - 1
        open_ = ~known
        columns = (np.concatenate([signed(mix(k_rows[starts].view(np.uint64) + k_at[starts].astype(np.uint64))), signed(hashes[open_])]),
                   np.repeat([True, False], [len(starts), int(open_.sum())]),
                   np.concatenate([k_ids[starts], ids[open_]]), np.concatenate([k_rows[starts], rows[open_]]),
                   np.concatenate([k_at[starts], at[open_]]).astype(np.int32),
                   np.concatenate([lengths, np.full(int(open_.sum()), window_words)]).astype(np.int32))
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["window", "settled", "doc_id", "row", "start", "length"])

    found = keyed.filter("doc_id is not null").mapInArrow(
        run, "window long, settled boolean, doc_id long, row long, start int, length int")
    first = F.min("doc_id").over(Window.partitionBy("window", "settled"))
    spans = (found.withColumn("first", first).filter("settled or first < doc_id")
             .groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "length"))).alias("repeats")))
    return keyed.join(spans, "row", "left").select("doc_id", "text", "repeats")


def without_repeats(spans: DataFrame) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)``: the words outside ``repeats``, joined by one space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, repeats in zip(texts_of(batch.column("text")), batch.column("repeats").to_pylist()):
                words = text.split()
                sizes.append(len(words))
                out, end = [], 0
                for span in repeats or ():
                    out += words[end : span["start"]]
                    end = max(end, span["start"] + span["length"])
                out += words[end:]
                removed.append(len(words) - len(out))
                kept.append(b" ".join(out).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                                             ["doc_id", "text", "n_words", "n_removed"])

    return spans.mapInArrow(run, "doc_id long, text string, n_words long, n_removed long")
