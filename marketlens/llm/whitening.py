"""Whitening of embeddings: uncorrelated components of unit variance, from exact sums.

Vectors of whole numbers are centred before they are multiplied, partition by
partition, so a large common offset costs no digits. The covariance is small and is
taken apart on Spark's driver: eigenvectors in single precision are corrected by
matrix multiplications in extended precision, which double the correct digits
each time. Eigenvalues too close to be told apart so far form a cluster; an
eigenproblem of the cluster's size turns its vectors into place.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.vectors import matrix
from marketlens.session import shared_dir


def refined_eigenvectors(symmetric: np.ndarray, most_steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and their unit eigenvectors as columns, both in extended precision."""
    unit = np.abs(symmetric).max(initial=0) or 1
    a = symmetric.astype(np.longdouble) / unit
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    last = np.inf
    for _ in range(most_steps):
        x, values, turned, off, apart = _measure(a, x)
        starts = np.flatnonzero(np.diff(-values, prepend=-np.inf) > apart)
        for start, end in zip(starts, [*starts[1:], len(a)]):
            if end - start > 1:
                x[:, start:end] = x[:, start:end] @ _cluster_rotation(turned[start:end, start:end])
        x, values, turned, off, apart = _measure(a, x)
        gap = values[None, :] - values[:, None]
        change = np.where(np.abs(gap) > apart, (turned + values[None, :] * off) / np.where(gap == 0, 1, gap), off / 2)
        x = x + x @ change
        step = np.abs(change).max(initial=0)
        if step < 1e-17 or last / 2 < step < 1e-7:
            break
        last = step
    x, values, *_ = _measure(a, x)
    return values * unit, x / np.sqrt((x * x).sum(axis=0))


def _measure(a: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """``x`` by falling eigenvalue, the eigenvalues, ``a`` in these columns, and how far they are from orthonormal.

    Last comes the least gap between eigenvalues that can be corrected one by
    one: with it, no vector is changed by more than a hundredth of another.
    """
    values = ((a @ x) * x).sum(axis=0) / (x * x).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    turned, off = x.T @ a @ x, np.eye(len(a)) - x.T @ x
    turned = (turned + turned.T) / 2  # rounding must not cost orthogonality where gaps are small
    return x, values, turned, off, 100 * (np.linalg.norm(turned - np.diag(values)) + np.linalg.norm(a) * np.linalg.norm(off))


def _cluster_rotation(block: np.ndarray) -> np.ndarray:
    """Turns the vectors of a cluster into eigenvectors; only the differences between its eigenvalues count."""
    centred = block - np.eye(len(block)) * np.trace(block) / len(block)
    scale = np.abs(centred).max() or 1
    return np.linalg.eigh((centred / scale).astype(np.float64))[1][:, ::-1].astype(np.longdouble)


class Whitening(NamedTuple):
    """What ``fit`` learnt: ``n`` distinct vectors, their ``sums``, and components by falling ``variances``."""

    n: int
    sums: np.ndarray
    total_variance: float
    variances: np.ndarray
    directions: np.ndarray

    def transform(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``n`` times each vector's difference from the mean, exact, and its whitened components."""
        away = self.n * vectors - self.sums
        return away, (away / self.n) @ (self.directions / np.sqrt(self.variances))


def _total(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all rows, of which there is at least one, of ``part``, which maps a matrix of vectors to an array of sums.

    Each partition adds up its own rows; partitions are added up in a tree of tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(part(matrix(b.column("value"))).ravel() for b in batches if b.num_rows)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total])], ["total"])

    totals = rows.select("value").mapInArrow(run, f"total array<{kind}>")
    return totals.rdd.map(lambda r: np.array(r.total)).treeReduce(np.add)


def fit(vectors: DataFrame, components: int) -> Whitening:
    """Learns the first ``components`` from every distinct vector of ``vectors(value array<long>)``, each once.

    No vector may be null or hold nulls; all must have the same length, else it is a
    ``ValueError``. Directions in which the vectors don't vary are left out, so
    an empty table or a single vector has no components. What reaches Spark's driver has the
    size of the covariance, whatever the number of rows.
    """
    shared_dir(vectors.sparkSession)
    distinct = vectors.select("value").distinct().checkpoint()
    n, least, size = distinct.agg(F.count("*"), F.min(F.size("value")), F.max(F.size("value"))).first()
    if least != size:
        raise ValueError(f"vectors have between {least} and {size} components")
    if not size:
        return Whitening(n, np.zeros(0, np.int64), 0.0, np.zeros(0), np.zeros((0, 0)))
    sums = _total(distinct, lambda x: x.sum(axis=0), "long")
    # Centred on the nearest whole number, products are exact; what is left of the mean is below 1.
    centre = sums // n
    products = _total(distinct, lambda x: (x - centre).astype(np.float64).T @ (x - centre).astype(np.float64), "double").reshape(size, size)
    rest = (sums - n * centre).astype(np.longdouble) / n
    covariance = products.astype(np.longdouble) / n - np.outer(rest, rest)
    values, directions = refined_eigenvectors(covariance)
    varying = values[:components] > size * np.finfo(np.float64).eps * values[0]
    kept = np.flatnonzero(varying)
    return Whitening(n, sums, float(np.trace(covariance)), values[kept].astype(np.float64), directions[:, kept].astype(np.float64))


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity, measured over the distinct vectors."""
    k = len(model.variances)
    if not k:
        return 0.0

    def products(x: np.ndarray) -> np.ndarray:
        whitened = np.column_stack([model.transform(x)[1], np.ones(len(x))])
        return whitened.T @ whitened

    total = _total(vectors.select("value").distinct(), products, "double").reshape(k + 1, k + 1) / model.n
    return float(np.abs(total[:k, :k] - np.outer(total[k, :k], total[k, :k]) - np.eye(k)).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened``, its components, and ``deviation``, the exact squared length of ``n`` times its distance from the mean.

    Repeated rows are kept.
    """
    def squared(away: np.ndarray) -> pa.Array:
        if np.abs(away).max(initial=0) >= 2**31 / max(away.shape[1], 1) ** 0.5:
            away = away.astype(object)
        return pa.array([int(v) for v in (away * away).sum(axis=1)], pa.decimal128(38, 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                away, whitened = model.transform(matrix(batch.column("value")))
                ends = np.arange(len(whitened) + 1, dtype=np.int32) * whitened.shape[1]
                yield batch.append_column("whitened", pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))).append_column("deviation", squared(away))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(run, schema + ", whitened array<double>, deviation decimal(38,0)")
