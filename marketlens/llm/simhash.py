"""Near-duplicate documents: SimHash fingerprints linked when few bits differ.

A fingerprint holds the majority vote of its text's shingle hashes in each of
64 bits. Fingerprints at most ``max_bits`` apart agree on at least two of
``max_bits + 2`` blocks of bits, so only fingerprints that share two blocks are
compared. The comparison is bit-sliced: bit 0 of all fingerprints is one long
integer, bit 1 the next, and so on; exclusive-or with the same integer shifted
by ``s`` rows compares every row with the row ``s`` further on at once, and
carry-save adders count the differing bits of all those pairs together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.words import signed, texts_of
from marketlens.session import shared_dir

BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Majority bits of the XXH64 hashes (seed 42) of the text's word shingles; no words: 0."""
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    width = min(shingle_words, len(words))
    starts = [0, *(ends[: len(words) - width] + 1).tolist()]
    of = xxhash.xxh64_intdigest
    hashes = np.array([of(line[a:b], 42) for a, b in zip(starts, ends[width - 1 :].tolist())], dtype="<u8")
    votes = np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of each row of ``documents(doc_id, text)``, the fingerprint as a long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t, shingle_words) for t in texts_of(batch.column("text"))], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(signed(values))], ["doc_id", "fingerprint"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def block_masks(max_bits: int) -> list[int]:
    """Masks of two blocks each; fingerprints at most ``max_bits`` apart agree under one of them."""
    edges = [round(i * BITS / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def count_bits(planes: list[int], sums: list[int]) -> None:
    """Add one-bit planes to the counters ``sums`` (bit 0, 1, 2, ... of every lane's count)."""
    level = 0
    while planes:
        if len(planes) % 2:
            planes = [*planes, 0]
        while len(sums) <= level:
            sums.append(0)
        carries = []
        for a, b in zip(planes[::2], planes[1::2]):
            differ = a ^ b
            carries.append((a & b) | (sums[level] & differ))
            sums[level] ^= differ
        planes = [c for c in carries if c]
        level += 1


def above(sums: list[int], limit: int, lanes: int) -> int:
    """The lanes (bits of ``lanes``) whose count is over ``limit``."""
    over, equal = 0, lanes
    for level in reversed(range(max(len(sums), limit.bit_length()))):
        plane = sums[level] if level < len(sums) else 0
        if limit >> level & 1:
            equal &= plane
        else:
            over |= equal & plane
            equal &= ~plane
    return over


def as_integer(flags: np.ndarray) -> int:
    return int.from_bytes(np.packbits(flags, bitorder="little").tobytes(), "little")


def near_pairs(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs at most ``max_bits`` apart among rows of one group.

    Groups are runs of rows; ``ends`` holds the end of each row's run. Blocks of
    eight planes are counted until every pair is over the limit.
    """
    rows = np.arange(len(prints))
    start = np.searchsorted(ends, ends, side="left")
    step = 1
    while True:
        keep = rows[(ends - start)[rows] > step]  # groups that still have pairs this far apart
        if not len(keep):
            return
        rows = keep
        bits = np.unpackbits(prints[rows].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        planes = [as_integer(bits[:, p]) for p in range(BITS)]
        until = 2 * step
        while step < until:
            within = alive = as_integer(rows + step < ends[rows])
            if not alive:
                break
            sums: list[int] = []
            for p in range(0, BITS, 8):
                count_bits([(x ^ (x >> step)) & alive for x in planes[p : p + 8]], sums)
                alive = within & ~above(sums, max_bits, within)
                if not alive:
                    break
            if alive:
                found = np.unpackbits(np.frombuffer(alive.to_bytes(len(rows) // 8 + 1, "little"), np.uint8), bitorder="little")
                at = rows[np.flatnonzero(found)]
                yield at, at + step
            step += 1


def spanning_links(prints: np.ndarray, ends: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect what ``near_pairs`` connects, without those inside a part already joined."""
    part = np.arange(len(prints))
    links = []
    for left, right in near_pairs(prints, ends, max_bits):
        apart = part[left] != part[right]
        if not apart.any():
            continue
        for a, b in zip(left[apart].tolist(), right[apart].tolist()):
            x, y = a, b
            while part[x] != x:
                x = part[x]
            while part[y] != y:
                y = part[y]
            if x != y:
                part[max(x, y)] = min(x, y)
                links.append((int(prints[a]), int(prints[b])))
        while (part[part] != part).any():
            part = part[part]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int, cell_rows: int = 2048) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints at most ``max_bits`` apart into the same parts.

    ``prints`` has one distinct, non-null ``fingerprint`` per row. A group that
    shares two blocks and has over ``cell_rows`` members is dealt into parts of about
    that size, and each pair of parts is compared in a task's own cell, so no
    group has to fit one task and no pair is left out.
    """
    masks = block_masks(max_bits)
    keyed = prints.select(
        "fingerprint",
        F.explode(F.array(*[F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(_long(m)).alias("bits"))
                            for i, m in enumerate(masks)])).alias("key"),
    ).select("fingerprint", "key.*")
    sizes = keyed.groupBy("band", "bits").count().filter("count > 1")
    parts = F.ceil(F.col("count") / cell_rows).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    cells = (keyed.join(sizes, ["band", "bits"])
             .withColumn("parts", parts).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("band", "bits", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint"))
    keys = ["band", "bits", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, keys):
            prints = table["fingerprint"].to_numpy().view(np.uint64)
            links = spanning_links(prints, run_ends(table, keys), max_bits)
            if links:
                values = np.array(links, dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(values[:, 0]), pa.array(values[:, 1])], ["a", "b"])

    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "a long, b long")


def run_ends(table: pa.Table, keys: list[str]) -> np.ndarray:
    """For each row, where its run of equal keys ends."""
    change = np.zeros(table.num_rows, dtype=bool)
    change[:1] = True
    for key in keys:
        values = table[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(change)
    return np.repeat(np.append(starts[1:], table.num_rows), np.diff(np.append(starts, table.num_rows)))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches as tables that never cut a group in two."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        table = pa.Table.from_batches(held)
        ends = run_ends(table, keys)
        last = int(np.searchsorted(ends, table.num_rows))
        if last:
            yield table.slice(0, last)
            held = table.slice(last).to_batches()
    if held:
        yield pa.Table.from_batches(held)


def _long(mask: int) -> F.Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``documents(doc_id, text)``.

    Two documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; ``component_id`` is the least id that links lead to, the
    document's own included. Texts without words, null ones too, share
    fingerprint 0. Rows without an id link others but cannot name a group: if a
    group has no id at all, its ``component_id`` is null. Repeated rows stay, and
    other columns are ignored.
    """
    shared_dir(documents.sparkSession)
    prints = fingerprints(documents, shingle_words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    parts = connected_components(fingerprint_links(firsts.select("fingerprint"), max_bits))
    members = firsts.join(parts, firsts["fingerprint"] == parts["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("part"))
    least = members.groupBy("part").agg(F.min("first_id").alias("component_id"))
    named = members.join(least, "part").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
