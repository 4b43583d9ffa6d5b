"""Per-cycle market statistics maintained by a stream over arriving quotes.

Quotes arrive as files in landing order. A streaming aggregate keyed by
``fetched_at`` keeps, per cycle, the advancer and decliner counts and the cap
total. There is no watermark: a cycle that lands hours after newer ones still
updates its own row, and the state holds one small row per cycle. The state
and the source offsets live in the checkpoint, so a restart neither loses nor
double-counts rows. Each micro-batch writes the full result as a numbered
version; readers take the newest complete one.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.exprs import round_half_even as r
from marketlens.operators.normalize import normalize_quotes
from marketlens.session import list_in_few_tasks
from marketlens.sinks import storage

STATS_SCHEMA = T.StructType(
    [
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("advancers", T.LongType()),
        T.StructField("decliners", T.LongType()),
        T.StructField("cap_total", T.DoubleType()),
    ]
)

_BATCH = re.compile(r"^batch_id=(\d+)$")


def cycle_stats(history: DataFrame) -> DataFrame:
    """Per cycle: rows, advancers, decliners and total cap (batch or stream)."""
    p24 = F.col("price_change_pct_24h")
    return history.groupBy("fetched_at").agg(
        F.count("*").alias("rows"),
        F.count_if(p24 > 0).alias("advancers"),
        F.count_if(p24 < 0).alias("decliners"),
        F.sum("market_cap").alias("cap_total"),
    )


def start_cycle_stats(
    spark: SparkSession,
    source: str,
    quote_schema: T.StructType,
    out_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    processing_time: str = "1 minute",
    max_file_age: str = "36500d",
) -> StreamingQuery:
    """Start the per-cycle statistics stream over Parquet quote files."""
    list_in_few_tasks(spark)
    reader = spark.readStream.schema(quote_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    reader = reader.option("maxFileAge", max_file_age)
    stats = cycle_stats(normalize_quotes(reader.parquet(source)))
    written: set[int] = set()

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_root}/batch_id={batch_id}")
        for old in sorted(written):
            if old < batch_id:
                storage.remove_own(spark, f"{out_root}/batch_id={old}")
                written.discard(old)
        written.add(batch_id)

    writer = (
        stats.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time
    )
    return writer.start()


def read_cycle_stats(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest complete per-cycle statistics written by the stream."""
    batches = sorted(int(m.group(1)) for n in storage.list_names(spark, out_root) if (m := _BATCH.match(n)))
    for batch_id in reversed(batches):
        if storage.exists(spark, f"{out_root}/batch_id={batch_id}/_SUCCESS"):
            return spark.read.schema(STATS_SCHEMA).parquet(f"{out_root}/batch_id={batch_id}")
    return spark.createDataFrame([], STATS_SCHEMA)


def breadth_from_stats(stats: DataFrame) -> DataFrame:
    """Advancers, decliners and net per cycle, oldest first."""
    return stats.select(
        "fetched_at", "advancers", "decliners",
        (F.col("advancers") - F.col("decliners")).alias("net"),
    ).orderBy("fetched_at")


def market_cap_from_stats(stats: DataFrame) -> DataFrame:
    """Total cap per cycle in trillions at 3 places, oldest first."""
    return stats.select(
        "fetched_at", r(F.col("cap_total") / 1e12, 3).alias("market_cap_tn")
    ).orderBy("fetched_at")
