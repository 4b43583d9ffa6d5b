"""Each corpus operator applied to the whole tables of a data folder.

Every function takes ``(spark, data_dir)``. Results name documents by
``doc_id`` and carry digests instead of long lists, so that they can be
compared between runs.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, disclosure, language_model, packing, quality, simhash, substrings, top_k,
                            toxicity, url_templates)
from marketlens.sources.tables import read_table

URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))


def in_fold(folds: int) -> Column:
    """Whether a document belongs to the fold kept out of training; rows without an id do not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


def vocabulary_ranks(folder: str | None = None) -> bytes:
    """The byte-level vocabulary in ``folder``, by default that of ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from four fifths of the labels."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(5))
    scored = quality.quality_scores(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", in_fold(5).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold ten-word windows of benchmark items, and how many of their words these cover."""
    found = decontamination.benchmark_overlap(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    ids = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(ids, 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def document_log_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probability of every document under the bigram model and under the unigram baseline."""
    documents = read_table(spark, data_dir, "documents").withColumn("training", ~in_fold(10))
    return language_model.text_scores(documents).select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, the probability that it is toxic, and the verdict."""
    scored = toxicity.toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return scored.drop("text")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page is allowed, by rule or by the record of its URL template."""
    return url_templates.judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 13-word passages that an earlier document holds."""
    kept = substrings.without_repeats(substrings.repeated_spans(read_table(spark, data_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that give it away."""
    found = disclosure.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, disclosure.KINDS[:4]),
                        F.sha2(text(F.filter("spans", lambda s: s["kind"] != "term")), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary_ranks(), 2048)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of every document and the least id of its near-duplicate group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best inner products of every twentieth vector against all others."""
    return top_k.top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)
