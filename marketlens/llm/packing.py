"""Documents tokenised and packed into as few fixed-length sequences as bounds allow.

Pieces are packed by best-fit decreasing, group by group. Lower bounds from dual
feasible functions certify the number of sequences, each group's and that of all pieces
together. Until the total meets its bound, groups exchange the pieces of
their unfilled sequences: these are pooled and packed again in fewer and larger
groups, as long as that saves sequences.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.words import texts_of
from marketlens.session import shared_dir

#: How the byte-level vocabulary splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Texts that the vocabulary keeps as one token wherever they stand, with their ids.
MARKERS = {"<|endoftext|>": 50256}


#: White space so long that looking ahead from it overflows the splitting pattern's stack.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


class Encoder(dict):
    """Token ids of texts as little-endian 32-bit numbers, with the ids of frequent words kept.

    A lone space always starts a token, so a text can be cut before it and the
    parts encoded one by one; texts with other runs of white space between their words
    are encoded whole.
    """

    def __init__(self, ranks: bytes, most: int = 300_000):
        merges = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.of = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=MARKERS)
        self.unsplit = tiktoken.Encoding("unsplit", pat_str=r"[\s\S]+", mergeable_ranks=merges, special_tokens={})
        self.most = most

    def ids(self, text: str) -> bytes:
        found, start = [], 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end() - (run.end() < len(text))  # the last space belongs to the next word
            found += self.of.encode(text[start : run.start()], allowed_special="all") + self.unsplit.encode(text[run.start() : end])
            start = end
        return np.array(found + self.of.encode(text[start:], allowed_special="all"), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        found = self[word] = self.ids(" " + word)
        return found

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if first and all(w and not w[0].isspace() and not w[-1].isspace() for w in rest) and not first[-1].isspace():
            return self.ids(first) + b"".join(map(self.__getitem__, rest))
        return self.ids(text)


def token_pieces(documents: DataFrame, ranks: bytes, length: int, end_id: int = 0) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)`` of every document's ids, ended by ``end_id``.

    Only a document longer than ``length`` is cut; all its pieces but the first are full.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)
    ending = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in batches:
            rows, pieces, starts, sizes, sums = [], [], [], [], []
            for row, text in enumerate(texts_of(batch.column("text"))):
                ids = encoder.encode(text.decode()) + ending
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % length + 1, n + 1, length)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(a)
                    sizes.append(b - a)
                    sums.append(zlib.crc32(ids[4 * a : 4 * b]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()), *(pa.array(x, pa.int64()) for x in (starts, sizes, sums))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long")


def least_bins(sizes: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``sizes``; see :func:`least_bins_of`."""
    return least_bins_of(np.bincount(sizes, minlength=capacity + 1), capacity)


def least_bins_of(count: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins for ``count[s]`` pieces of each size ``s``, from dual feasible functions.

    For every threshold up to half the capacity, sizes that leave less than the threshold
    free count as full bins and sizes below the threshold count as nothing.
    """
    weight = np.cumsum(count * np.arange(capacity + 1))
    number = np.cumsum(count)
    t = np.arange(0, capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    middle = weight[capacity - t] - np.where(t > 0, weight[t - 1], 0)
    return int((large - (-middle // capacity)).max())


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin and offset of each size, and the space left in each bin."""
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free: list[int] = []
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit s is set while some bin has s tokens free
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            chosen = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        bins[i], offsets[i] = chosen, capacity - space
        free[chosen] = left = space - size
        if left:
            by_space[left].append(chosen)
            spaces |= 1 << left
    return bins, offsets, np.array(free, dtype=np.int64)


def _packer(length: int, number: int) -> Callable[[pa.Table], pa.Table]:
    """Packs one group of round ``number``; ``unfilled`` marks the pieces of sequences with room left."""
    def run(table: pa.Table) -> pa.Table:
        bins, offsets, free = best_fit_decreasing(table["length"].to_numpy(), length)
        first = ((number << 24) + table["group"][0].as_py()) << 32
        return (table.drop_columns(["group"]).append_column("sequence_id", pa.array(first + bins))
                .append_column("offset", pa.array(offsets)).append_column("unfilled", pa.array(free[bins] > 0)))

    return run


def pack(pieces: DataFrame, length: int, group_rows: int = 50_000, most_group_rows: int = 800_000) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: no sequence exceeds ``length`` or has gaps.

    ``pieces`` has a ``length`` column of 1 to ``length`` tokens. Groups start with about ``group_rows``
    pieces and double with every exchange, up to ``most_group_rows``.
    """
    shared_dir(pieces.sparkSession)
    columns = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    pieces = pieces.checkpoint()

    def packed(rows: DataFrame, groups: int, number: int) -> DataFrame:
        dealt = rows.withColumn("group", F.pmod(F.xxhash64(*columns, F.lit(number)), F.lit(groups)))
        return dealt.groupBy("group").applyInArrow(_packer(length, number), schema + ", sequence_id long, offset long, unfilled boolean").checkpoint()

    def sequences(rows: DataFrame) -> int:
        return rows.filter("offset = 0").count()

    count = np.zeros(length + 1, dtype=np.int64)
    for size, n in pieces.groupBy("length").count().collect():
        count[size] = n
    groups = int(count.sum()) // group_rows + 1
    current, number, settled = packed(pieces, groups, 0), 0, None
    gap = sequences(current) - least_bins_of(count, length)
    while gap and groups > 1:
        number += 1
        group_rows = min(2 * group_rows, most_group_rows)
        filled, unfilled = (current.filter(c).drop("unfilled") for c in ("not unfilled", "unfilled"))
        groups = unfilled.count() // group_rows + 1
        again = packed(unfilled.select(*columns), groups, number)
        saved = sequences(unfilled) - sequences(again)
        if saved > 0:
            settled = filled if settled is None else settled.unionByName(filled)
            current, gap = again, gap - saved
        elif group_rows == most_group_rows:
            break
    current = current.drop("unfilled")
    return current if settled is None else settled.unionByName(current)


def pack_documents(documents: DataFrame, ranks: bytes, length: int = 2048) -> DataFrame:
    """Every document of ``documents(doc_id, text)`` placed in sequences of at most ``length`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of its ids as little-endian 32-bit numbers), ``sequence_id`` and
    ``offset`` there. ``ranks`` is the content of a byte-level vocabulary in
    rank format. A null or empty text is its end token alone; repeated rows are packed
    each; other columns are ignored.
    """
    return pack(token_pieces(documents, ranks, length), length)
