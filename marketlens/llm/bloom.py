"""A log-frequency Bloom filter: quantised counts of hashed keys in a fixed number of bytes.

A key counted ``c`` times has level ``1 + floor(log2(c))`` and is entered once
for every level up to its own; a lookup probes level after level until one is
missing. Keys are dealt into segments by their leading bits, so that Spark
builds each segment in its own group. ``build_filter`` makes one filter of a fixed
size, in which a segment that would get too full leaves out its lowest levels.
``build_filters`` leaves nothing out: it makes segments as large as their keys
need and deals them into as many filters of bounded size, to be probed in turn.
``probe_segments`` is for filters too large to collect: the keys to look up come to
the segments instead, so its cost doesn't depend on the number of filters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import mix

PROBES = 4
#: Probes set per bit at which a quarter of the bits are 1; then 1 in 256 absent keys looks present.
LOAD = 0.2877
LEVEL_STEP = 0xD6E8FEB86659FD93


def count_level(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts.astype(np.float64))[1]


def level_count(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that share a level, on a log scale; 0 for level 0."""
    return np.where(levels < 2, levels, 2.0 ** (levels - 0.5))


def probe_bits(keys: np.ndarray, level: int, segment_bits: int | np.ndarray) -> np.ndarray:
    """Bit positions inside the segment, one row per probe."""
    spread = mix(keys + np.uint64(level * LEVEL_STEP % 2**64))
    stride = (spread >> np.uint64(32)) | np.uint64(1)
    return np.stack([(spread + np.uint64(i) * stride) & (np.uint64(segment_bits) - np.uint64(1)) for i in range(PROBES)])


def key_steps(keys: np.ndarray) -> bytes:
    """Sorted keys as the steps between them: the first bytes of all steps, then the second ones, and so on.

    The leading bytes of steps are nearly all 0, so that compression leaves them out when keys are exchanged.
    """
    return np.diff(keys, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def stepped_keys(data: bytes | pa.Buffer) -> np.ndarray:
    """The keys that ``key_steps`` wrote."""
    steps = np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(8, -1).T)
    return np.cumsum(steps.view(np.uint64).reshape(-1), dtype=np.uint64)


def pack(keys: np.ndarray, counts: np.ndarray, segments: int) -> pa.RecordBatch:
    """Sorted distinct keys with their counts as one row per segment."""
    bounds = np.searchsorted(keys >> np.uint64(65 - segments.bit_length()), np.arange(segments + 1, dtype=np.uint64))
    used = np.flatnonzero(np.diff(bounds))
    cut = lambda values, encode: pa.array([encode(values[bounds[s] : bounds[s + 1]]) for s in used], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), cut(keys, key_steps), cut(counts.astype(np.uint32), np.ndarray.tobytes)], ["segment", "keys", "counts"])


PACKED = "segment int, keys binary, counts binary"


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their counts."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order].astype(np.int64), starts) if len(keys) else counts[:0]


@dataclass
class CountFilter:
    bits: np.ndarray  # one row of bytes per segment
    left_out: int  # total count of the keys that did not fit
    partial: np.ndarray  # whether a segment left keys out

    def may_lack(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key could have been left out."""
        return self.partial[keys >> np.uint64(65 - len(self.partial).bit_length())]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key; 0 if it was not entered."""
        segments, width = self.bits.shape
        return find_levels(self.bits.reshape(-1), keys, (keys >> np.uint64(65 - segments.bit_length())) * np.uint64(width), width * 8)


def find_levels(flat: np.ndarray, keys: np.ndarray, base: np.ndarray, segment_bits: int | np.ndarray) -> np.ndarray:
    """The level of each key, whose segment starts at the byte ``base`` and has ``segment_bits``."""
    found = np.zeros(len(keys), dtype=np.int64)
    active = np.arange(len(keys))
    level = 0
    while len(active):
        level += 1
        hit = np.ones(len(active), dtype=bool)
        for row in probe_bits(keys[active], level, segment_bits if np.isscalar(segment_bits) else segment_bits[active]):
            hit &= (flat[base[active] + (row >> np.uint64(3))] >> (row & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        active = active[hit]
        found[active] = level
        if level == 64:
            break
    return found


@dataclass
class FilterPart:
    """The segments of a filter from number ``first`` on, each with its own size."""

    segments: int
    first: int
    widths: np.ndarray  # bytes, powers of two
    bits: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key; 0 if it was not entered or belongs to another part."""
        own = (keys >> np.uint64(65 - self.segments.bit_length())).astype(np.int64) - self.first
        here = np.flatnonzero((own >= 0) & (own < len(self.widths)))
        starts = (np.cumsum(self.widths) - self.widths).astype(np.uint64)
        found = np.zeros(len(keys), dtype=np.int64)
        found[here] = find_levels(self.bits, keys[here], starts[own[here]], self.widths[own[here]].astype(np.uint64) * np.uint64(8))
        return found


def build_filter(packed: DataFrame, megabytes: int, segments: int = 256,
                 level: Callable[[np.ndarray], np.ndarray] = count_level, keep_all: bool = False) -> CountFilter:
    """Add up packed counts (see ``pack``) and enter every key whose ``level`` is over 0.

    The result has ``megabytes`` MB (a power of two) whatever the number of
    keys; it is collected segment by segment and meant to be broadcast. With
    ``keep_all`` a full segment takes every key anyway: more absent keys then
    look present, but no entered key is missed.
    """
    return _collected(_segments(packed, megabytes, segments, level, keep_all), megabytes, segments)


def build_filters(packed: DataFrame, megabytes: int, segments: int) -> Iterator[FilterPart]:
    """Add up packed counts and enter every key into one of as many filters as they need.

    Each filter has at most ``megabytes`` MB, unless a single segment needs more.
    """
    def run(table: pa.Table) -> pa.Table:
        return pa.table({"segment": table["segment"].slice(0, 1), "bits": pa.array([_roomy(table)], pa.binary())})

    built = packed.groupBy("segment").applyInArrow(run, "segment int, bits binary").checkpoint()
    widths = np.full(segments, 8)  # a segment without keys is an empty one
    for row in built.select("segment", F.length("bits").alias("width")).collect():
        widths[row.segment] = row.width
    first = 0
    while first < segments:
        size = np.cumsum(widths[first:])
        last = first + max(1, int(np.searchsorted(size, megabytes * 2**20, "right")))
        part = FilterPart(segments, first, widths[first:last], np.zeros(size[last - first - 1], dtype=np.uint8))
        starts = np.cumsum(part.widths) - part.widths
        for row in built.filter(F.col("segment").between(first, last - 1)).toLocalIterator():
            start = starts[row.segment - first]
            part.bits[start : start + len(row.bits)] = np.frombuffer(row.bits, dtype=np.uint8)
        yield part
        first = last


def probe_segments(packed: DataFrame) -> DataFrame:
    """Add up packed counts and look up every key of every packed row in the filter that they make.

    ``packed`` has a column ``block`` besides those of ``pack``. Returns ``(block, segment, levels)``,
    one byte per key in the order of the row's keys. Keys counted 0 times are looked up without being entered.
    """
    def run(table: pa.Table) -> pa.Table:
        bits = np.frombuffer(_roomy(table), dtype=np.uint8)
        found = []
        for row in table["keys"]:
            keys = stepped_keys(row.as_buffer())
            found.append(find_levels(bits, keys, np.zeros(len(keys), np.uint64), len(bits) * 8).astype(np.uint8).tobytes())
        return pa.table({"block": table["block"], "segment": table["segment"], "levels": pa.array(found, pa.binary())})

    return packed.groupBy("segment").applyInArrow(run, "block long, segment int, levels binary")


def _roomy(table: pa.Table) -> bytes:
    """The bits of one segment, as large as its keys need."""
    keys, counts = _joined(table)
    levels = count_level(counts)
    width = 8
    while levels.sum() * PROBES > LOAD * width * 8:
        width *= 2
    return _entered(keys, levels, width)


def _joined(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of packed rows with their counts."""
    keys = np.concatenate([stepped_keys(row.as_buffer()) for row in table["keys"]])
    return add_up(keys, np.frombuffer(b"".join(table["counts"].to_pylist()), dtype=np.uint32))


def _entered(keys: np.ndarray, levels: np.ndarray, width: int) -> bytes:
    """A segment of ``width`` bytes that holds each key at every level up to its own."""
    bits = np.zeros(width * 8, dtype=bool)
    for number in range(1, int(levels.max(initial=0)) + 1):
        bits[probe_bits(keys[levels >= number], number, width * 8).reshape(-1)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _segments(packed: DataFrame, megabytes: int, segments: int,
              level: Callable[[np.ndarray], np.ndarray] = count_level, keep_all: bool = False) -> DataFrame:
    """The bits of each segment, and the total count of the keys left out."""
    width = megabytes * 2**20 // segments

    def run(table: pa.Table) -> pa.Table:
        keys, counts = _joined(table)
        levels = level(counts)
        sizes = np.bincount(levels, weights=levels, minlength=2)
        fits = np.ones(len(sizes), dtype=bool) if keep_all else np.cumsum(sizes[::-1])[::-1] * PROBES <= LOAD * width * 8
        least = max(1, int(np.argmax(fits))) if fits.any() else len(sizes)
        kept = levels >= least
        return pa.table({"segment": table["segment"].slice(0, 1), "bits": pa.array([_entered(keys[kept], levels[kept], width)], pa.binary()),
                         "left_out": pa.array([int(counts[(levels > 0) & ~kept].sum())], pa.int64())})

    return packed.groupBy("segment").applyInArrow(run, "segment int, bits binary, left_out long")


def _collected(built: DataFrame, megabytes: int, segments: int) -> CountFilter:
    result = CountFilter(np.zeros((segments, megabytes * 2**20 // segments), dtype=np.uint8), 0, np.zeros(segments, dtype=bool))
    for row in built.select("segment", "bits", "left_out").collect():
        result.bits[row.segment] = np.frombuffer(row.bits, dtype=np.uint8)
        result.left_out += row.left_out
        result.partial[row.segment] = row.left_out > 0
    return result
