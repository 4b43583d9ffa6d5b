"""One clean row per asset and cycle out of the stored history and newly quoted rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from marketlens.operators.normalize import UNKNOWN, normalized_columns
from marketlens.schema import SNAPSHOT_COLUMNS


def curate(stored: DataFrame, quotes: DataFrame, report: Observation | None = None) -> DataFrame:
    """The 16 snapshot columns with one row per ``id`` and ``fetched_at``, whole rows of ``stored`` or ``quotes``.

    ``stored`` holds snapshot rows, ``quotes`` raw ones. A cycle that was quoted replaces the stored
    one. Rows without an id name no asset and are left out. Of several rows the one that landed last stays,
    then the one furthest down its page, then the greatest by its columns in order.
    Curating the result again changes nothing.

    ``report`` gets the numbers of rows while the result is written: ``rows_read``,
    ``without_id``, ``replaced_cycles`` (stored rows of cycles that were quoted), and ``rows_kept`` and
    ``rows_merged`` of the rest.
    """
    quoted = quotes.select("fetched_at").distinct().withColumn("quoted", F.lit(True))
    old = stored.join(quoted, "fetched_at", "left").select(
        F.lit(None).cast("timestamp").alias("landed_at"), F.lit(None).cast("int").alias("position"), *SNAPSHOT_COLUMNS,
        F.coalesce("quoted", F.lit(False)).alias("replaced"))
    new = quotes.select("landed_at", "position", *normalized_columns(quotes), F.lit(False).alias("replaced"))
    named = F.coalesce(F.col("id") != UNKNOWN, F.lit(False))
    usable = named & ~F.col("replaced")
    best = F.max(F.when(usable, F.struct("landed_at", "position", *SNAPSHOT_COLUMNS)))
    # Rows left out keep a place in the grouping, so that one pass counts them too.
    rows = old.unionByName(new).withColumn("asset", F.when(usable, F.col("id"))).groupBy("fetched_at", "asset").agg(
        best.alias("best"), F.count("*").alias("rows"), F.count_if(~named).alias("nameless"), F.count_if(named & F.col("replaced")).alias("replaced"))
    if report is not None:
        total = lambda column: F.coalesce(F.sum(column), F.lit(0))
        kept = F.col("best").isNotNull()
        rows = rows.observe(
            report, total("rows").alias("rows_read"), total("nameless").alias("without_id"), total("replaced").alias("replaced_cycles"),
            F.count_if(kept).alias("rows_kept"), total(F.when(kept, F.col("rows") - 1)).alias("rows_merged"))
    return rows.filter(F.col("best").isNotNull()).select(*[F.col(f"best.{c}").alias(c) for c in SNAPSHOT_COLUMNS])
