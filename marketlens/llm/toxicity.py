"""Toxicity: ordinal regression of severity grades on sparse word features.

One weight per feature serves all grades; ordered thresholds turn the weighted
sum into the probability of reaching each grade (a cumulative-link model with
the logistic link). The expected severity is the sum of these probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.features import collect_features, labelled_sample, row_sums, score_texts
from marketlens.llm.words import character_classes, mix, range_hashes, split_words

BITS = 20
STEM_BYTES = (4, 5, 6)
LETTERS = character_classes(bytes(b for b in range(128) if not chr(b).isalpha()), rest=1)
STEM = np.uint64(0x3F84D5B5B5470917)


def words_and_stems(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every word and of its first bytes, which inflected and compound forms share."""
    words = split_words(texts, LETTERS)
    every_owner, owners, hashes = words.owners(), [words.owners()], [words.hashes]
    data = np.frombuffer(words.text, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    for size in STEM_BYTES:
        long = np.flatnonzero(words.ends - words.starts >= size)
        starts = words.starts[long]
        owners.append(every_owner[long])
        hashes.append(mix(range_hashes(data, starts, starts + size) ^ STEM))
    return np.concatenate(owners), np.concatenate(hashes)


@dataclass
class Severity:
    weights: np.ndarray
    offsets: np.ndarray  # one per grade above 0, falling

    def reach(self, bounds: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """The probability of reaching each grade above 0, one row per text."""
        total = row_sums(self.weights[buckets], bounds)
        return 1 / (1 + np.exp(-np.clip(total[:, None] + self.offsets, -40, 40)))


def telling(marked: np.ndarray, buckets: np.ndarray, least_evidence: float) -> np.ndarray:
    """Which buckets are over-represented in marked texts, by the likelihood ratio of their share.

    ``marked`` says for every feature occurrence whether its text has a grade
    above 0. Chance alone rarely reaches 25 among a million features.
    """
    both = np.bincount(buckets, minlength=1 << BITS)
    hits = np.bincount(buckets[marked], minlength=1 << BITS)
    usual = marked.mean() if len(marked) else 0.5
    term = lambda seen, expected: seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9))
    evidence = 2 * (term(hits, both * usual) + term(both - hits, both * (1 - usual)))
    return (hits > both * usual) & (evidence >= least_evidence)


def fit(grades: np.ndarray, bounds: np.ndarray, buckets: np.ndarray, rounds: int = 200, l1: float = 2e-5, rate: float = 0.5,
        least_evidence: float = 25) -> Severity:
    """Penalised maximum likelihood by proximal gradient steps with a step size per weight.

    Features that do not tell marked texts from others keep weight 0, so a text
    does not become suspicious by its length.
    """
    top = max(int(grades.max(initial=0)), 1)
    share = np.array([(np.sum(grades > k) + 0.5) / (len(grades) + 1) for k in range(top)])
    model = Severity(np.zeros(1 << BITS), np.log(share / (1 - share)))
    rows = np.repeat(np.arange(len(grades), dtype=np.int32), np.diff(bounds))
    kept = telling(np.repeat(grades > 0, np.diff(bounds)), buckets, least_evidence)[buckets]
    rows, buckets = rows[kept], buckets[kept]
    bounds = np.searchsorted(rows, np.arange(len(grades) + 1))
    seen, seen_offsets = np.full(1 << BITS, 1e-8), np.full(top, 1e-8)
    for _ in range(rounds if len(grades) else 0):
        reach = np.hstack([np.ones((len(grades), 1)), model.reach(bounds, buckets), np.zeros((len(grades), 1))])
        upper, lower = reach[np.arange(len(grades)), grades], reach[np.arange(len(grades)), grades + 1]
        inside = np.maximum(upper - lower, 1e-9)
        slope = (upper + lower - 1) / len(grades)
        step = np.bincount(buckets, weights=slope[rows], minlength=1 << BITS)
        seen += step**2
        pace = rate / np.sqrt(seen)
        moved = model.weights - pace * step
        model.weights = np.sign(moved) * np.maximum(np.abs(moved) - pace * l1, 0)
        turn = (np.bincount(grades, weights=lower * (1 - lower) / inside, minlength=top + 1)[:top]
                - np.bincount(grades, weights=upper * (1 - upper) / inside, minlength=top + 1)[1 : top + 1]) / len(grades)
        seen_offsets += turn**2
        model.offsets = np.minimum.accumulate(model.offsets - rate * turn / np.sqrt(seen_offsets))
    return model


def severity_grades(sample: DataFrame, least_texts: int = 5, steps: tuple[int, ...] = (3, 8)) -> DataFrame:
    """Grades for ``sample(label, text)`` with labels 0 and 1: how much of a marked text is giveaway words.

    A giveaway occurs in at least ``least_texts`` texts, nearly all labelled 1. A text labelled 0 has
    grade 0; one labelled 1 has grade 1, and one more for each of ``steps`` that
    its number of giveaways reaches.
    """
    words = F.split(F.lower("text"), r"[^\p{L}]+")
    rows = sample.withColumn("row", F.xxhash64("text"))
    # Copies of a text count once, else their giveaways would add up.
    each = rows.select("row", "label", "text").distinct().select("row", "label", F.explode(words).alias("word")).filter("word != ''")
    giveaways = (each.distinct().groupBy("word").agg(F.sum("label").alias("marked"), F.count("*").alias("texts"))
                 .filter((F.col("marked") >= least_texts) & (F.col("marked") >= 0.95 * F.col("texts"))).select("word"))
    hits = each.filter("label = 1").join(giveaways, "word").groupBy("row").agg(F.count("*").alias("hits"))
    reached = sum(((F.coalesce("hits", F.lit(0)) >= s).cast("int") for s in steps), F.lit(1))
    return rows.join(hits, "row", "left").select(F.when(F.col("label") == 1, reached).otherwise(0).alias("label"), "text")


def toxicity_scores(documents: DataFrame, labels: DataFrame, label: str = "toxic", training_rows: int = 6000,
                    learn_from: DataFrame | None = None) -> DataFrame:
    """``(doc_id, text, severity, probability, toxic)`` for every row of ``documents(doc_id, text)``.

    ``severity`` is the expected grade, ``probability`` that of any grade above
    0, and ``toxic`` whether it is over one half. The model learns from at
    most ``training_rows`` rows of ``labels``, chosen by the hash of their id,
    with the texts of ``learn_from`` (by default ``documents`` itself).
    A null or empty text has no feature and gets the usual grade of such a text.
    Repeated rows stay; other columns are ignored.
    """
    sample = severity_grades(labelled_sample(documents if learn_from is None else learn_from, labels, label, training_rows))
    grades, bounds, buckets, _ = collect_features(sample, words_and_stems, BITS, counted=False)
    shared = documents.sparkSession.sparkContext.broadcast(fit(grades, bounds, buckets))

    def score(bounds: np.ndarray, buckets: np.ndarray, _counts: np.ndarray) -> list[np.ndarray]:
        reach = shared.value.reach(bounds, buckets)
        return [reach.sum(axis=1), reach[:, 0], reach[:, 0] > 0.5]

    return score_texts(documents, words_and_stems, BITS, {"severity": "double", "probability": "double", "toxic": "boolean"}, score)
