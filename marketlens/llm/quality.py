"""Text quality: logistic regression over hashed word n-grams, learnt by follow-the-regularised-leader.

Words and runs of punctuation are tokens; features are single tokens and pairs
of neighbours. A token that repeats the one before it counts as the same
feature whatever the token, which is what monotonous junk has in common.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from marketlens.llm.features import collect_features, labelled_sample, row_sums, score_texts
from marketlens.llm.words import WHITE_SPACE, character_classes, combine, split_words

BITS = 18
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())
TOKENS = character_classes(WHITE_SPACE, b"", MARKS, rest=1)
REPEATED = np.uint64(0xC0AC29B7C97C50DD)


def ngrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of every token and of every pair of neighbours."""
    words = split_words(texts, TOKENS)
    owners, one = words.owners(), words.hashes
    together = owners[1:] == owners[:-1]
    two = np.where(one[1:] == one[:-1], REPEATED, combine(one[:-1], one[1:]))
    return np.concatenate([owners, owners[1:][together]]), np.concatenate([one, two[together]])


@dataclass
class Leader:
    """Follow-the-regularised-leader state: each weight follows from ``z`` and ``n`` alone."""

    rate: float = 0.3
    l1: float = 0.2
    l2: float = 1e-3

    def fit(self, labels: np.ndarray, bounds: np.ndarray, buckets: np.ndarray, values: np.ndarray, passes: int) -> np.ndarray:
        z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
        for _ in range(passes):
            for label, a, b in zip(labels, bounds, bounds[1:]):
                at = np.append(buckets[a:b], 1 << BITS)  # the last weight is the intercept
                x = np.append(values[a:b], 1.0)
                w = self.weights(z[at], n[at])
                slope = (1 / (1 + np.exp(-np.clip(w @ x, -30, 30))) - label) * x
                z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / self.rate * w
                n[at] += slope**2
        return self.weights(z, n)

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - self.l1, 0) / ((1 + np.sqrt(n)) / self.rate + self.l2)


def unit_length(bounds: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Counts scaled so that every text has length 1, whatever its size."""
    values = counts.astype(np.float64)
    length = np.sqrt(np.maximum(row_sums(values**2, bounds), 1e-12))
    return values / np.repeat(length, np.diff(bounds))


def quality_scores(documents: DataFrame, labels: DataFrame, label: str = "quality", training_rows: int = 4000, passes: int = 4) -> DataFrame:
    """``(doc_id, text, score)`` for every row; the score is the probability of label 1.

    The model learns from at most ``training_rows`` rows of ``labels(doc_id, label)``,
    chosen by the hash of their id; more rows barely change it. Empty and null
    texts get the score of a text without any feature. Without labels every
    score is 0.5. Repeated rows stay; other columns are ignored.
    """
    known, bounds, buckets, counts = collect_features(labelled_sample(documents, labels, label, training_rows), ngrams, BITS)
    weights = Leader().fit(known, bounds, buckets, unit_length(bounds, counts), passes)
    shared = documents.sparkSession.sparkContext.broadcast(weights)

    def score(bounds: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        weights = shared.value
        total = row_sums(weights[buckets] * unit_length(bounds, counts), bounds) + weights[-1]
        return [1 / (1 + np.exp(-total))]

    return score_texts(documents, ngrams, BITS, {"score": "double"}, score)
