"""Hard negatives: rows of another label that score almost as high for an anchor as its positives.

Inner products are searched by length and by coordinate. Rows of similar length
share a bucket, which keeps its rows' directions sorted by every coordinate. A row can
reach a given score only if its direction lies within some angle of the
anchor's, so each coordinate of it must lie in a range around the anchor's own. The ranges
of the anchor's largest coordinates, its focus, are cut out of the sorted lists and
intersected; only rows in all of them are scored. Buckets too short to reach the
score are skipped whole. Scores of whole numbers are exact.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.vectors import is_finite, matrix, scaled
from marketlens.session import shared_dir

#: Coordinates of an anchor whose ranges are intersected.
FOCUS = 4

#: Allowance for rounding in angles and cosines, so that no row is ruled out by it.
SLACK = 1e-9


def lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


class LengthBucket:
    """Rows of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, rows: np.ndarray):
        size = lengths(rows)
        directions = rows / np.where(size > 0, size, 1)[:, None]
        self.rows, self.longest = rows, size.max()
        self.order = np.argsort(directions, axis=0)
        self.place = np.argsort(self.order, axis=0)
        # Coordinates lie between -1 and 1, so lists moved 4 apart form one sorted array.
        self.lists = (np.take_along_axis(directions, self.order, axis=0) + 4 * np.arange(rows.shape[1])).T.ravel()

    def ranges(self, anchors: np.ndarray, size: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each anchor's focus coordinates, and where the feasible values start and end in their lists.

        ``least`` is the score to reach; ``size`` holds the anchors' lengths.
        """
        n = len(self.rows)
        focus = np.argsort(-np.abs(anchors), axis=1, kind="stable")[:, :FOCUS]
        cosine = np.where(least > 0, least / np.maximum(size * self.longest, 1e-300), -1.0)
        angle = np.arccos(np.clip(cosine - SLACK, -1, 1))[:, None]
        own = np.arccos(np.clip(np.take_along_axis(anchors, focus, axis=1) / np.maximum(size, 1e-300)[:, None], -1, 1))
        low, high = np.cos(np.minimum(own + angle, np.pi)) - SLACK, np.cos(np.maximum(own - angle, 0)) + SLACK
        # A row without length scores 0, whatever its coordinates.
        low, high = np.where(least[:, None] > 0, low, -2), np.where(least[:, None] > 0, high, 2)
        return focus, np.searchsorted(self.lists, low + 4 * focus) - n * focus, np.searchsorted(self.lists, high + 4 * focus, "right") - n * focus

    def scores(self, anchors: np.ndarray, least: np.ndarray) -> np.ndarray:
        """Every row's score for each anchor; -inf where it is certain to stay below ``least``."""
        found = np.full((len(anchors), len(self.rows)), -np.inf)
        size = lengths(anchors)
        focus, first, last = self.ranges(anchors, size, least)
        reachable = least <= size * self.longest * (1 + SLACK)
        width = (last - first).min(axis=1, initial=len(self.rows))
        wide = reachable & (2 * width > len(self.rows))
        found[wide] = anchors[wide] @ self.rows.T
        for i in np.flatnonzero(reachable & ~wide):
            narrowest, *others = np.argsort(last[i] - first[i])
            rows = self.order[first[i, narrowest] : last[i, narrowest], focus[i, narrowest]]
            for f in others:
                place = self.place[rows, focus[i, f]]
                rows = rows[(first[i, f] <= place) & (place < last[i, f])]
            found[i, rows] = self.rows[rows] @ anchors[i]
        return found


class Rows(NamedTuple):
    row: np.ndarray
    vec_id: np.ndarray
    label: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Rows:
        return cls(*(table[c].to_numpy() for c in ("row", "vec_id", "label")), matrix(table["value"]))

    def take(self, at: np.ndarray | slice) -> Rows:
        return Rows(*(c[at] for c in self))


def best_in_block(anchors: Rows, least: np.ndarray, most: np.ndarray, block: Rows, same_label: bool, k: int, bucket_rows: int) -> tuple[np.ndarray, ...]:
    """The k best rows of the block in each score window of each anchor: anchor, window, row of the block, score.

    ``least`` and ``most`` have a column for each window. Rows have the anchor's
    label or another one, and are never the anchor itself.
    """
    block_order = np.argsort(-lengths(block.value), kind="stable")
    least = least.copy()
    kept = [np.zeros((3, 0)) for _ in range(least.shape[1])]  # anchor, row, score
    for start in range(0, len(block_order), bucket_rows):
        at = block_order[start : start + bucket_rows]
        rows = block.take(at)
        scores = LengthBucket(rows.value).scores(anchors.value, least.min(axis=1))
        scores[((anchors.label[:, None] == rows.label) != same_label) | (anchors.row[:, None] == rows.row)] = -np.inf
        for window, before in enumerate(kept):
            inside = np.where(scores <= most[:, window, None], scores, -np.inf)
            bound = least[:, window]
            if len(at) > k:
                bound = np.maximum(bound, np.partition(inside, len(at) - k, axis=1)[:, len(at) - k])
            anchor, row = np.nonzero((inside >= bound[:, None]) & (inside > -np.inf))
            merged = np.concatenate([before, [anchor, at[row], inside[anchor, row]]], axis=1)
            merged = merged[:, np.lexsort((block.vec_id[merged[1].astype(np.int64)], -merged[2], merged[0]))]
            rank = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0])
            kept[window] = merged = merged[:, rank < k]
            full = merged[:, rank[rank < k] == k - 1]
            least[full[0].astype(np.int64), window] = full[2]
    anchor, window, row, score = np.concatenate([np.insert(rows, 1, window, axis=0) for window, rows in enumerate(kept)], axis=1)
    return anchor.astype(np.int64), window.astype(np.int32), row.astype(np.int64), score.astype(np.int64)


FOUND = "row long, window int, vec_id long, score long"


def _search(asking: DataFrame, stored: DataFrame, groups: int, same_label: bool, k: int, bucket_rows: int) -> DataFrame:
    """The k best rows of ``stored`` in every score window of ``asking``: ``row``, ``window``, ``rank``, ``vec_id``, ``score``.

    ``asking`` has the columns of ``stored`` and ``windows``, an array of (least, most); it is dealt into ``groups``.
    """
    blocks = stored.groupBy("size", "block").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max("length").alias("longest"))
    last = stored.agg(F.max("block")).first()[0] or 0
    wanted = F.col("label").between(F.col("low"), F.col("high")) if same_label else (F.col("low") != F.col("high")) | (F.col("low") != F.col("label"))
    in_reach = F.exists("windows", lambda w: (w["least"] <= w["most"]) & (w["least"] <= F.col("length") * F.col("longest") * (1 + SLACK)))
    left = (asking.drop("block").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last))))
            .join(blocks, ["size", "block"]).filter(wanted & in_reach)
            .select("row", "vec_id", "label", "value", "windows", "size", "block", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("group")))
    # Aliases tell the columns of the two sides apart, which come from the same table.
    right = stored.select(*[F.col(c).alias(c) for c in ("row", "vec_id", "label", "value", "size", "block")], F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))

    def compare(askers: pa.Table, rows: pa.Table) -> pa.Table:
        columns = [[np.zeros(0, np.int64)], [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]]
        if askers.num_rows and rows.num_rows:
            block = Rows.of(rows)
            for start in range(0, askers.num_rows, bucket_rows):
                part = askers.slice(start, bucket_rows)
                anchors, windows = Rows.of(part), part["windows"].to_pylist()
                width = max(map(len, windows))
                # An anchor with fewer windows than others gets some that nothing fits.
                bounds = np.array([[(w["least"], w["most"]) for w in ws] + [(np.inf, -np.inf)] * (width - len(ws)) for ws in windows])
                anchor, window, row, score = best_in_block(anchors, bounds[:, :, 0], bounds[:, :, 1], block, same_label, k, bucket_rows)
                for column, values in zip(columns, (anchors.row[anchor], window, block.vec_id[row], score)):
                    column.append(values)
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in columns], ["row", "window", "vec_id", "score"])

    keys = ["size", "block", "group"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(compare, FOUND)
    order = Window.partitionBy("row", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: F.Column, label: F.Column | str = "label", positives: int = 5, negatives: int = 5,
                   least_percent: int = 80, scale: int = 256, bucket_rows: int = 1024, block_values: int = 4_000_000) -> DataFrame:
    """For each anchor and each of its best ``positives`` rows of the same label, the best ``negatives`` of other labels.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label`` (whole numbers; or give ``label`` as an
    expression). Components become ``floor(scale * x)``; a score is the exact inner product with the anchor, as
    long as it is below 2**53. Higher scores come first, ties by the smaller ``vec_id``. A negative scores at most as
    much as the positive and at least ``least_percent`` of it, so a positive with a score below 0 has none.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    Rows with a null label, a null vector, or a null or non-finite component take
    no part. Vectors of different lengths are not compared. Repeated rows are
    rows of their own: positives for each other. Other columns are ignored.

    Rows are stored in blocks by label and length; anchors meet every block that
    can hold a row for them. A task holds one block of ``block_values`` components (32 MB) and
    as many anchors, and compares ``bucket_rows`` of each at a time.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    label = F.col(label) if isinstance(label, str) else label
    rows = (vectors.filter(label.isNotNull() & is_finite("embedding"))
            .select("vec_id", label.cast("long").alias("label"), scaled("embedding", scale).alias("value"), F.coalesce(is_anchor, F.lit(False)).alias("asks"))
            .withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.size("value"))
            .withColumn("length", F.sqrt(F.aggregate("value", F.lit(0.0), lambda sum_, x: sum_ + x * x))))
    n, asked, widest = (v or 0 for v in rows.agg(F.count("*"), F.count_if("asks"), F.max("size")).first())
    blocks = max(spark.sparkContext.defaultParallelism, n * widest // block_values + 1)
    groups = asked * widest // block_values + 1
    stored = rows.repartitionByRange(blocks, "size", "label", F.desc("length"), "row").withColumn("block", F.spark_partition_id()).checkpoint()

    anchors = stored.filter("asks")
    anything = F.array(F.struct(F.lit(float("-inf")).alias("least"), F.lit(float("inf")).alias("most")))
    best = _search(anchors.withColumn("windows", anything), stored, groups, True, positives, bucket_rows).select(
        "row", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")).checkpoint()
    windows = best.groupBy("row").agg(F.transform(F.array_sort(F.collect_list(F.struct("window", "positive_score"))), lambda p: F.struct(
        F.ceil(p["positive_score"] * least_percent / 100).cast("double").alias("least"), p["positive_score"].cast("double").alias("most"))).alias("windows"))
    found = _search(anchors.join(windows, "row"), stored, groups, False, negatives, bucket_rows).withColumnRenamed("vec_id", "negative_id")
    return (found.join(best, ["row", "window"]).join(anchors.select("row", F.col("vec_id").alias("anchor_id")), "row")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", F.col("score").alias("negative_score")))
