"""Words of whole texts as numpy arrays: where each word lies, and a 64-bit hash of its bytes.

Python objects per word would dominate the cost of every text operator, so a
run of texts is joined into one byte string and split in a few array passes.
Equal words have equal hashes wherever they occur; different words share one
with a chance of about n**2 / 2**65 among n distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

WHITE_SPACE = b" \t\n\v\f\r"

#: Odd, so that multiplying by its powers can be undone modulo 2**64.
STEP = 0x9E3779B97F4A7C15
STEP_BACK = pow(STEP, -1, 2**64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    z = values.astype(np.uint64)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of ordered pairs of hashes."""
    return mix(left * np.uint64(STEP) + right)


BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(STEP))

_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64; the table is kept and grown."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        known[0] = 1
        _powers[base] = known = np.cumprod(known, dtype=np.uint64)
    return known[:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each range ``values[start:end]``, from one running sum over all values."""
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers(STEP, len(values)), out=total[1:])
    return mix((total[ends] - total[starts]) * powers(STEP_BACK, len(values) + 1)[starts])


def character_classes(*classes: bytes, rest: int = 0) -> np.ndarray:
    """A class for each byte value: 0 separates words; a word is a run of one other class.

    The first argument holds the bytes of class 0, the next those of class 1,
    and so on; all other bytes have the class ``rest``.
    """
    table = np.full(256, rest, dtype=np.uint8)
    for number, members in enumerate(classes):
        table[list(members)] = number
    return table


#: Words between ASCII white space.
SPACED = character_classes(WHITE_SPACE, rest=1)


class Words(NamedTuple):
    """The words of text ``i`` are ``first[i]:first[i + 1]`` of the other arrays."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    text: bytes

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def split_words(texts: list[bytes], classes: np.ndarray = SPACED, lower: bool = True) -> Words:
    """Split texts (UTF-8) into words; ``lower`` lower-cases A-Z only."""
    joined = b"\n".join(texts) + b"\n"
    if lower:
        joined = joined.lower()
    data = np.frombuffer(joined, dtype=np.uint8)
    kind = np.zeros(len(data) + 1, dtype=np.uint8)
    kind[1:] = classes[data]
    change = np.flatnonzero(kind[1:] != kind[:-1])
    starts = change[kind[change + 1] != 0]
    ends = change[kind[change] != 0]
    begins = np.zeros(len(texts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in texts], out=begins[1:])
    hashes = range_hashes(BYTE_HASH[data], starts, ends)
    return Words(np.searchsorted(starts, begins), starts, ends, hashes, joined)


def texts_of(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; a null text is empty."""
    return [t or b"" for t in column.cast(pa.large_string()).cast(pa.large_binary()).to_pylist()]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows in slices of at most ``most`` bytes of text; one longer text is a slice of its own."""
    for batch in batches:
        texts = texts_of(batch.column(text))
        start = size = 0
        for i, t in enumerate(texts):
            if i > start and size + len(t) > most:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if texts:
            yield batch.slice(start), texts[start:]


def signed(values: np.ndarray) -> np.ndarray:
    """64-bit hashes as Spark's long."""
    return values.view(np.int64)
