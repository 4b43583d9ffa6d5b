"""Fingerprints of documents that show which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup sketch: each paragraph's digest is added
to three cells. Subtracting two versions' cells leaves only the paragraphs that
differ. A cell with one of them names it; taking it out of its other
cells uncovers more, until all cells are empty. If some are left, too many paragraphs
differ for the number of cells, and the pair is compared again with larger sketches.

Paragraphs end at line breaks. Long ones are cut further, after a sentence or 24
bytes, so that a short text has several too. Their order doesn't matter; a
paragraph's second occurrence counts as another paragraph.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from marketlens.llm.words import STEP, mix, signed, texts_of

PARAGRAPH = re.compile(rb"[^\n.!?]{1,24}+[\n.!?]*+|[\n.!?]++")

#: Cells that each digest is added to, one in each part of the sketch.
PARTS = 3


def paragraph_digests(texts: Sequence[bytes]) -> list[np.ndarray]:
    """The distinct 64-bit digests of each text's paragraphs; repeats are numbered."""
    of, found = xxhash.xxh64_intdigest, []
    for text in texts:
        digests = np.sort(np.array([of(p) for p in PARAGRAPH.findall(text)], dtype=np.uint64))
        repeat = np.arange(len(digests)) - np.searchsorted(digests, digests)
        found.append(mix(digests + repeat.astype(np.uint64) * np.uint64(STEP)))
    return found


def _tags(digests: np.ndarray) -> np.ndarray:
    """A second hash of digests: a sum of digests hardly ever has the sum of their tags."""
    return mix(digests ^ np.uint64(STEP))


def _cells(digests: np.ndarray, cells: int) -> Iterator[np.ndarray]:
    """The cell of each digest in each part."""
    part = cells // PARTS
    for i in range(PARTS):
        yield i * part + (mix(digests + np.uint64(i + 1)) % np.uint64(part)).astype(np.int64)


def sketches(digests: Sequence[np.ndarray], cells: int) -> np.ndarray:
    """One sketch per list of digests: for each cell the sums, modulo 2**64, of its digests and their tags."""
    sums = np.zeros((len(digests) * cells, 2), dtype=np.uint64)
    if len(digests):
        joined, owner = np.concatenate(digests), np.repeat(np.arange(len(digests)), [len(d) for d in digests])
        for cell in _cells(joined, cells):
            np.add.at(sums[:, 0], owner * cells + cell, joined)
            np.add.at(sums[:, 1], owner * cells + cell, _tags(joined))
    return sums.reshape(len(digests), cells, 2)


def peel(difference: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """What subtracted sketches hold: sketch number, digest and sign of each entry, and which sketches are read in full."""
    cells = difference.shape[1]
    sums, found = difference.reshape(-1, 2).copy(), [np.zeros((3, 0), dtype=np.uint64)]
    live = np.arange(len(sums))
    while True:
        live = live[sums[live].any(axis=1)]
        alone = []
        for sign in (np.uint64(1), np.uint64(2**64 - 1)):
            digests, tags = (sums[live] * sign).T
            single = _tags(digests) == tags
            alone.append(np.stack([(live[single] // cells).astype(np.uint64), digests[single], np.full(single.sum(), sign)]))
        entries = np.concatenate(alone, axis=1)
        if not entries.shape[1]:
            break
        entries = entries[:, np.lexsort(entries)]
        entries = entries[:, np.append(True, (entries[:, 1:] != entries[:, :-1]).any(axis=0))]
        found.append(entries)
        owner, digests, sign = entries
        for cell in _cells(digests, cells):
            np.subtract.at(sums[:, 0], owner.astype(np.int64) * cells + cell, digests * sign)
            np.subtract.at(sums[:, 1], owner.astype(np.int64) * cells + cell, _tags(digests) * sign)
    owner, digests, sign = np.concatenate(found, axis=1)
    return owner.astype(np.int64), digests, sign.view(np.int64), ~sums.reshape(difference.shape).any(axis=(1, 2))


def _split(owner: np.ndarray, digests: np.ndarray, n: int) -> list[np.ndarray]:
    """The digests of each of ``n`` owners."""
    order = np.argsort(owner, kind="stable")
    return np.split(digests[order], np.searchsorted(owner[order], np.arange(1, n)))


def differing(before: Sequence[np.ndarray], after: Sequence[np.ndarray], cells: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each pair of versions the digests that only the first and only the second has."""
    found: list = [None] * len(before)
    left = np.arange(len(before))
    while len(left):
        difference = sketches([before[i] for i in left], cells) - sketches([after[i] for i in left], cells)
        owner, digests, sign, complete = peel(difference)
        removed, added = (_split(owner[kept], digests[kept], len(left)) for kept in (sign > 0, sign < 0))
        for i in np.flatnonzero(complete):
            found[left[i]] = removed[i], added[i]
        left = left[~complete]
        cells *= 4
    return found


def compare_versions(documents: DataFrame, text: str, versions: Sequence[str], cells: int = 9, rows: int = 256) -> DataFrame:
    """Fingerprints of each row's ``text`` and of other versions of it, and how they differ.

    ``documents`` has a text column ``text`` and one per entry of ``versions``; null texts are empty. They
    are replaced by ``<column>_fingerprint``, a sketch of ``cells`` cells (a multiple of 3) in
    hexadecimal digits. Each version also gets ``<column>_removed`` and ``<column>_added``, the digests of
    paragraphs that only ``text`` or only the version has, and ``<column>_likeness``: shared
    paragraphs divided by all distinct ones, 1 for two empty texts. Other columns
    are kept unless a result has their name. ``rows`` texts are compared at a time.
    """
    names = [text, *versions]
    results = [(f"{n}_fingerprint", "string") for n in names]
    results += [(f"{v}_{what}", kind) for v in versions for what, kind in (("removed", "array<long>"), ("added", "array<long>"), ("likeness", "double"))]
    others = [f for f in documents.schema if f.name not in {*names, *dict(results)}]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, rows) for i in range(0, whole.num_rows, rows)):
                digests = [paragraph_digests(texts_of(batch.column(n))) for n in names]
                columns = [batch.column(f.name) for f in others]
                columns += [pa.array([s.tobytes().hex() for s in sketches(d, cells).astype(">u8")], pa.string()) for d in digests]
                for other in digests[1:]:
                    changes = differing(digests[0], other, cells)
                    removed, added = ([len(c[i]) for c in changes] for i in (0, 1))
                    sizes = np.array([len(d) for d in digests[0]]), np.array(added)
                    union = sizes[0] + sizes[1]
                    likeness = np.where(union > 0, (sizes[0] - np.array(removed)) / np.maximum(union, 1), 1.0)
                    columns += [pa.array([signed(c[i]) for c in changes], pa.list_(pa.int64())) for i in (0, 1)] + [pa.array(likeness)]
                yield pa.RecordBatch.from_arrays(columns, fields)

    kinds = [(f.name, f.dataType.simpleString()) for f in others] + results
    fields = [name for name, _ in kinds]
    return documents.select(*[f"`{f.name}`" for f in others], *names).mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in kinds))
