"""Cleans a document corpus and packs it into training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on what the stages
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontamination, disclosure, packing, simhash, toxicity
from marketlens.llm.queries import vocabulary_ranks
from marketlens.session import run_dir
from marketlens.sources.tables import read_table


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but the text in ``doc_id``, so that they travel with the row."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("doc_id"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that are more likely toxic than not."""
    scored = toxicity.toxicity_scores(_keyed(docs), read_table(spark, data_dir, "labels"), learn_from=docs)
    return scored.filter(~F.col("toxic")).select("doc_id.*", "text").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the least id of each near-duplicate group; rows without an id come last."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64(*docs.columns).alias("row"))
    key = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    groups = simhash.near_duplicates(rows.select(key.alias("doc_id"), "document.text"), shingle_words=4, max_bits=4)
    kept = groups.filter(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.row").alias("row")).distinct()
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row"]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes documents that hold a passage of the benchmark."""
    found = decontamination.benchmark_overlap(_keyed(docs), read_table(spark, data_dir, "benchmark"))
    return found.filter(F.size("hits") == 0).select("doc_id.*", "text").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data, and terms that give it away, by their kind."""
    found = disclosure.find_personal_data(_keyed(docs)).select("doc_id.*", F.col("clean_text").alias("text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places every document's tokens in sequences of 2048."""
    return packing.pack_documents(docs, vocabulary_ranks(), 2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; every stage's result is stored in the shared folder for the next."""
    docs, folder = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
