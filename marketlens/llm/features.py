"""Hashed sparse text features, and the bounded labelled samples that classifiers learn from."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bloom import add_up
from marketlens.llm.words import slices

SLICE_BYTES = 1 << 20

#: Texts to the owner, hash and weight class of every feature occurrence.
Extract = Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]


def sparse_rows(texts: list[bytes], extract: Extract, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bounds of each text's features, their buckets (below ``2 ** bits``) and their counts."""
    owners, hashes = extract(texts)
    keys, counts = add_up((owners.astype(np.uint64) << np.uint64(bits)) | (hashes >> np.uint64(64 - bits)), np.ones(len(hashes), np.int64))
    bounds = np.searchsorted(keys >> np.uint64(bits), np.arange(len(texts) + 1, dtype=np.uint64))
    return bounds, (keys & np.uint64((1 << bits) - 1)).astype(np.int32), counts.astype(np.float32)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``(label, text)`` of at most ``rows`` labelled documents, the same ones every time.

    Rows without id or label are left out; an id that is labelled twice counts once.
    """
    chosen = (labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return documents.select("doc_id", "text").join(chosen, "doc_id").dropDuplicates(["doc_id"]).select("label", "text")


def collect_features(sample: DataFrame, extract: Extract, bits: int, counted: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Labels, row bounds, buckets and (unless not ``counted``) counts of a bounded sample, extracted in the tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", SLICE_BYTES):
            bounds, buckets, counts = sparse_rows(texts, extract, bits)
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("label"), cut(buckets), cut(counts if counted else counts[:0])], ["label", "buckets", "counts"])

    rows = sample.mapInArrow(run, "label int, buckets binary, counts binary").collect()
    rows.sort(key=lambda r: (r.buckets, r.counts, r.label))  # training does not depend on the order of tasks
    np.random.default_rng(0).shuffle(rows)
    joined = lambda name, kind: np.frombuffer(b"".join(r[name] for r in rows), dtype=kind)
    bounds = np.cumsum([0, *(len(r.buckets) // 4 for r in rows)])
    return np.array([r.label for r in rows], dtype=np.int64), bounds, joined("buckets", np.int32), joined("counts", np.float32)


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row's values; 0 for a row without any."""
    total = np.append(0.0, np.cumsum(values, dtype=np.float64))
    return total[bounds[1:]] - total[bounds[:-1]]


def score_texts(documents: DataFrame, extract: Extract, bits: int, columns: dict[str, str],
                score: Callable[[np.ndarray, np.ndarray, np.ndarray], list[np.ndarray]]) -> DataFrame:
    """``doc_id`` and ``text`` of every row with the ``columns`` (name to type) that ``score`` derives from its features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", SLICE_BYTES):
            found = score(*sparse_rows(texts, extract, bits))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), *map(pa.array, found)], ["doc_id", "text", *columns])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        run, ", ".join([f"doc_id {kind}", "text string", *(f"{k} {v}" for k, v in columns.items())]))
