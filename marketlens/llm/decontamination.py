"""Benchmark passages found in documents by Wu-Manber multi-pattern search over words.

Every window of ``window_words`` consecutive words of a benchmark item is a
pattern. The search looks at the last two words under the pattern's length: a
shift table says how far no pattern can possibly end, so most words are never
looked at. Where the shift is 0, the patterns that end in these two words are
compared with the text directly.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import texts_of

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return (text or b"").translate(FOLD).split()


class Patterns:
    """Word sequences of one length, ready to be searched for."""

    def __init__(self, length: int, patterns: dict[tuple[bytes, ...], list]):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.last_word: set[bytes] = set()
        self.bucket: dict[tuple[bytes, ...], list] = defaultdict(list)
        for pattern, items in patterns.items():
            self.last_word.update(pattern[self.block - 1 :])
            for end in range(self.block, length + 1):
                block = pattern[end - self.block : end]
                self.shift[block] = min(length - end, self.shift.get(block, length))
            self.bucket[pattern[-self.block :]].append((pattern, items))

    def search(self, text: list[bytes]) -> Iterator[tuple[int, list]]:
        """Where each occurrence starts, with the items that hold the pattern."""
        # A word that no pattern holds in or after its first block lets the whole length pass;
        # two words that never stand together in a pattern let all but the block's start pass.
        length, block, last_word, shift = self.length, self.block, self.last_word, self.shift
        end, n = length, len(text)
        while end <= n:
            if text[end - 1] not in last_word:
                end += length - block + 1
                continue
            ending = tuple(text[end - block : end])
            step = shift.get(ending, length - block + 1)
            if step:
                end += step
                continue
            start = end - length
            here = tuple(text[start:end])
            for pattern, items in self.bucket[ending]:
                if pattern == here:
                    yield start, items
            end += 1


def compile_items(items: list[tuple], window_words: int) -> list[Patterns]:
    """Patterns of ``(item_id, text)`` rows by length; a shorter item is one pattern of its own."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for item_id, text in items:
        found = words(text)
        width = min(window_words, len(found))
        for start in range(len(found) - width + 1 if width else 0):
            holders = by_length[width][tuple(found[start : start + width])]
            if item_id not in holders:
                holders.append(item_id)
    return [Patterns(length, patterns) for length, patterns in sorted(by_length.items())]


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with those that touch or overlap joined."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame, window_words: int = 10,
                      part_mb: float = 2) -> DataFrame:
    """Columns ``n_words``, ``hits`` and ``items`` beside ``doc_id`` and ``text`` of every document.

    ``hits`` are the spans of words inside any occurrence of a window of
    ``benchmark(item_id, text)``, merged; ``items`` are the ids of the items
    with occurring windows, in order. A null text has no words, items without
    words or id match nothing, repeated rows stay, and other columns are ignored.

    Every task needs the search tables, so the benchmark is dealt into parts of
    about ``part_mb`` of text, collected one at a time; the documents flow
    through one search per part without a shuffle. Ordinary benchmarks are a
    single part.
    """
    asked = benchmark.select("item_id", "text").filter("item_id is not null and text is not null").distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size // (part_mb * 1e6)) + 1
    ids = asked.schema["item_id"].dataType.simpleString()
    found = documents.select("doc_id", "text", F.lit(0).alias("n_words"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("hits"),
                             F.expr(f"cast(array() as array<{ids}>)").alias("items"))
    for part in range(parts):
        rows = asked.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        found = _search(found, [(r.item_id, r.text.encode()) for r in rows], window_words)
    return found


def _search(found: DataFrame, items: list[tuple], window_words: int) -> DataFrame:
    shared = found.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = compile_items(shared.value, window_words)
        for batch in batches:
            lengths, hits, ids = [], batch.column("hits").to_pylist(), batch.column("items").to_pylist()
            for i, text in enumerate(texts_of(batch.column("text"))):
                line = words(text)
                lengths.append(len(line))
                new = [(start, start + group.length, held) for group in patterns for start, held in group.search(line)]
                if new:
                    hits[i] = merge([(h["start"], h["end"]) for h in hits[i]] + [(a, b) for a, b, _ in new])
                    ids[i] = sorted({*ids[i], *(item for *_, held in new for item in held)})
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array(lengths, pa.int32()), pa.array(hits, SPANS),
                 pa.array(ids, batch.schema.field("items").type)], ["doc_id", "text", "n_words", "hits", "items"])

    return found.mapInArrow(run, found.schema)
