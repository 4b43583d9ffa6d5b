"""Texts scored by a bigram model whose counts of word pairs sit in log-frequency Bloom filters.

A text is its words, lower-cased A-Z, then one end token. The model mixes the
count of a word after its predecessor with the word's own probability
(Dirichlet smoothing). Without that count, a text's probability depends on how often its
words occur only, which is known exactly. Where repeated probes of the filters
find the pair, they add a gain. Counts of pairs are rounded down there, so the probabilities
of all words after another never add up to more than 1. Counts of single words are always exact.
The filter of a small corpus is broadcast. That of a larger one stays spread over the
tasks that build its segments, and the pairs of all texts are sent there, once.
Beside it stands an exact add-0.1 unigram score, the baseline the model has to beat.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.bloom import PACKED, add_up, build_filters, pack, probe_segments
from marketlens.llm.words import combine, signed, slices, split_words, texts_of
from marketlens.session import shared_dir

END = np.uint64(0x452821E638D01377)
SLICE_BYTES = 1 << 20
SEGMENTS = 256
#: Text whose pairs one segment of a spread filter holds, at most about so much.
SEGMENT_BYTES = 4 << 20
#: Text that is looked up together in a spread filter, about so much.
BLOCK_BYTES = 8 << 20


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text followed by ``END``, and the number of tokens per text."""
    words = split_words(texts)
    line = np.full(len(words.hashes) + len(texts), END)
    line[np.arange(len(words.hashes)) + words.owners()] = words.hashes
    return line, words.counts() + 1


def pairs(line: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before it; every text begins after an ``END``."""
    return combine(np.append(END, line[:-1]), line)


def counted(batches: Iterator[pa.RecordBatch], keys_of, most: int = 1 << 21) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys with counts, added up over about ``most`` tokens at a time."""
    held, size = [], 0
    for _, texts in slices(batches, "text", SLICE_BYTES):
        held.append(keys_of(tokens(texts)[0]))
        size += len(held[-1])
        if size >= most:
            keys = np.concatenate(held)
            yield add_up(keys, np.ones(len(keys), np.uint32))
            held, size = [], 0
    if held:
        keys = np.concatenate(held)
        yield add_up(keys, np.ones(len(keys), np.uint32))


def word_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs in the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in counted(batches, lambda line: line):
            yield pa.RecordBatch.from_arrays([pa.array(signed(keys)), pa.array(counts)], ["word", "n"])

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def packed_pairs(documents: DataFrame, segments: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in counted(batches, pairs):
            yield pack(keys, counts, segments)

    return documents.select("text").mapInArrow(run, PACKED)


@dataclass
class FrequentWords:
    """Exact counts of the most frequent words, and what these add to the scores of texts."""

    words: np.ndarray  # hashes in order, as signed numbers
    counts: np.ndarray
    weight: float  # a word's own share in the mixture is its count times this
    smoothing: float

    def sums(self, rows: pa.RecordBatch | pa.Table, line: np.ndarray, sizes: np.ndarray, levels: np.ndarray) -> pa.RecordBatch:
        """Sums over the frequent words of each text, and its other words with the ``levels`` of their pairs."""
        starts = np.cumsum(sizes) - sizes
        slot = np.searchsorted(self.words, signed(line))
        slot[slot == len(self.words)] = 0
        common = self.words[slot] == signed(line) if len(self.words) else np.zeros(len(line), bool)
        at = slot[common]
        base, score = np.zeros(len(line)), np.zeros(len(line))
        base[common] = np.log10(self.counts + 0.1)[at]
        # Words are followed as often as they occur, so a text's words give both numerators and denominators.
        score[common] = (np.log10(self.weight * self.counts) - np.log10(self.counts + self.smoothing))[at]
        paired = np.flatnonzero(common & (levels > 0))
        score[paired] += np.log10(1 + 2.0 ** (levels[paired] - 1.0) / (self.weight * self.counts[slot[paired]]))
        rare = pa.array(np.append(0, np.cumsum(np.add.reduceat(~common, starts, dtype=np.int64))), pa.int32())
        column = lambda name: rows[name].combine_chunks() if isinstance(rows, pa.Table) else rows[name]
        return pa.RecordBatch.from_arrays(
            [column("doc_id"), column("training"), pa.array(sizes), pa.array(np.add.reduceat(common, starts, dtype=np.int64)),
             pa.array(np.add.reduceat(base, starts)), pa.array(np.add.reduceat(score, starts)),
             pa.ListArray.from_arrays(rare, signed(line[~common])), pa.ListArray.from_arrays(rare, levels[~common].astype(np.int8))],
            ["doc_id", "training", "n_tokens", "n_common", "log_common", "score", "rare", "levels"])


def sums_by_broadcast(documents: DataFrame, frequent: FrequentWords, megabytes: int, schema: str) -> DataFrame:
    """``FrequentWords.sums`` of every text, with a filter of up to ``megabytes`` MB in every task."""
    pair_filter = next(build_filters(packed_pairs(documents.filter("training"), SEGMENTS), megabytes, SEGMENTS))
    shared = documents.sparkSession.sparkContext.broadcast(pair_filter)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in slices(batches, "text", SLICE_BYTES):
            line, sizes = tokens(texts)
            yield frequent.sums(batch, line, sizes, shared.value.levels(pairs(line)))

    return documents.mapInArrow(run, schema)


def sums_by_exchange(documents: DataFrame, frequent: FrequentWords, size: int, schema: str) -> DataFrame:
    """``FrequentWords.sums`` of every text, with a filter spread over tasks; ``size`` is that of all texts in bytes.

    Texts are dealt into blocks. A block sends each different pair to the filter's segment
    once, with its count in the block's training texts, and gets its level back.
    """
    segments = max(SEGMENTS, 1 << (size // SEGMENT_BYTES).bit_length())
    blocks = documents.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(size // BLOCK_BYTES + 1)))

    def ask(table: pa.Table) -> pa.Table:
        line, sizes = tokens(texts_of(table["text"]))
        packed = pack(*add_up(pairs(line), np.repeat(table["training"].to_numpy(), sizes)), segments)
        return pa.table([pa.repeat(table["block"][0], len(packed)), *packed.columns], ["block", *packed.schema.names])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        line, sizes = tokens(texts_of(table["text"]))
        _, place = np.unique(pairs(line), return_inverse=True)
        # Segments hold ranges of keys, so their answers in order are those of all keys in order.
        levels = np.frombuffer(b"".join(answers.sort_by("segment")["levels"].to_pylist()), dtype=np.uint8)
        return pa.Table.from_batches([frequent.sums(table, line, sizes, levels[place])])

    levels = probe_segments(blocks.groupBy("block").applyInArrow(ask, f"block long, {PACKED}"))
    return blocks.groupBy("block").cogroup(levels.groupBy("block")).applyInArrow(score, schema)


def text_scores(documents: DataFrame, training: str = "training", head_words: int = 1 << 18,
                word_mb: int = 16, pair_mb: int = 32, smoothing: float = 100.0) -> DataFrame:
    """Scores of every text, learnt from the rows whose ``training`` column is true.

    Returns ``doc_id``, ``training``, ``n_tokens`` (the end included),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and
    ``score``, the base-10 logarithms of the text's probability under the
    unigram baseline and under the model. A null or empty text is its end token.
    Repeated rows stay, other columns are ignored; without any training text
    every token is unknown and the model gives it probability 1.

    Exact counts of the ``head_words`` most frequent words, or as many as ``word_mb`` MB hold, are
    broadcast. The remaining tokens are joined with the full table of counts, so that no
    frequent word is a join key. Rounded counts of all pairs are in a filter, which is
    broadcast if ``pair_mb`` MB are sure to hold it.
    """
    shared_dir(documents.sparkSession)
    documents = documents.select("doc_id", F.col(training).alias("training"), "text")
    counts = word_counts(documents.filter("training")).checkpoint()
    total, distinct, once = (v or 0 for v in counts.agg(F.sum("n"), F.count("*"), F.count_if(F.col("n") == 1)).first())
    head = counts.orderBy(F.desc("n"), "word").limit(min(head_words, word_mb << 16)).toArrow().sort_by("word")
    unseen = (once + 1) / (total + 1)  # the share of tokens to expect outside the training texts
    weight = smoothing * (1 - unseen) / max(total, 1)
    frequent = FrequentWords(head["word"].to_numpy(), head["n"].to_numpy(), weight, smoothing)
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, training boolean, n_tokens long, n_common long, log_common double, score double, "
              "rare array<long>, levels array<tinyint>")
    # A filter takes under 4 bytes per token.
    if 4 * total <= pair_mb << 20:
        sums = sums_by_broadcast(documents, frequent, pair_mb, schema)
    else:
        size = documents.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(16))).first()[0]
        sums = sums_by_exchange(documents, frequent, size, schema)
    scored = sums.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    seen = F.log10(F.col("n") * weight) - F.log10(F.col("n") + smoothing)
    gain = F.when(F.col("level") > 0, F.log10(1 + F.pow(F.lit(2.0), F.col("level") - 1) / (F.col("n") * weight))).otherwise(0.0)
    unseen_log = float(np.log10(smoothing * unseen) - np.log10(smoothing))
    rest = (scored.select("row", F.explode(F.arrays_zip("rare", "levels")).alias("token"))
            .select("row", F.col("token.rare").alias("word"), F.col("token.levels").alias("level")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("n").alias("n_rare"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.1))).alias("log_rare"),
                                F.sum(F.coalesce(seen + gain, F.lit(unseen_log))).alias("score_rare")))
    score = F.col("score") + F.coalesce("score_rare", F.lit(0.0))
    scale = np.log10(total + 0.1 * (distinct + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_common") + F.coalesce("log_rare", F.lit(0.0)) - F.col("n_tokens") * float(scale)).alias("base_score"), F.least(score, F.lit(0.0)).alias("score"))
