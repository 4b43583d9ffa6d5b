"""Exact top-k inner products by reading sorted lists only, without looking rows up by id.

Candidates are dealt into blocks. A block keeps, for every dimension, its rows
sorted by that component. Queries read all lists in step, from the end that
their own component favours. After a given depth the components read so far
give each row a lower and an upper bound for its score. Rows whose upper bound
is below the k-th best lower bound cannot qualify; once few others are left,
their final scores are resolved. Each block returns k rows per query at most,
and the best k of all blocks are the answer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shared_dir


class SortedLists:
    """The rows of a block, with the place of each row in the list of every dimension."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.place = np.argsort(np.argsort(-rows, axis=0, kind="stable"), axis=0, kind="stable")
        self.sorted = -np.sort(-rows, axis=0)

    def bounds(self, queries: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds of all scores after ``depth`` entries of each list, one row per query."""
        n = len(self.rows)
        low = high = 0.0
        for weights, read, next_value, last_value in (
                (np.maximum(queries, 0), self.place < depth, self.sorted[min(depth, n - 1)], self.sorted[-1]),
                (np.minimum(queries, 0), self.place >= n - depth, self.sorted[max(n - 1 - depth, 0)], self.sorted[0])):
            known = weights @ np.where(read, self.rows, 0.0).T
            unread = (~read).astype(np.float64).T
            low = low + known + (weights * last_value) @ unread
            high = high + known + (weights * next_value) @ unread
        return low, high


def best_rows(lists: SortedLists, queries: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query, rows that include its k best (all ties with the k-th too), and their scores."""
    n = len(lists.rows)
    found: list = [None] * len(queries)
    left = np.arange(len(queries))
    depth = max(1, n // 4)
    while len(left):
        low, high = lists.bounds(queries[left], depth)
        least = np.partition(low, n - k, axis=1)[:, n - k] if n > k else np.full(len(left), -np.inf)
        possible = high >= least[:, None]
        done = (possible.sum(axis=1) <= max(4 * k, n // 8)) | (depth >= n)
        for i in np.flatnonzero(done):
            rows = np.flatnonzero(possible[i])
            found[left[i]] = rows, lists.rows[rows] @ queries[left[i]]
        left = left[~done]
        depth = min(n, 2 * depth)
    return found


def top_inner_products(vectors: DataFrame, is_query: F.Column, k: int = 20, scale: int = 64, block_rows: int = 4096) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the k highest scores of every query row against all other rows.

    ``vectors`` has ``vec_id`` and ``embedding``; components become
    ``floor(scale * x)`` and the score is their exact inner product, as long as it is below 2**53.
    Ties go to the smaller ``vec_id``. Vectors that are null, or hold a null or
    non-finite component, take no part, and vectors of different lengths are not compared.
    A repeated row is a row of its own: a candidate for its copies, with results of its own.

    Queries and candidates meet block by block; a task holds one block of each.
    """
    shared_dir(vectors.sparkSession)
    usable = F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.filter(usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("value"), F.coalesce(is_query, F.lit(False)).alias("asks"))
        .withColumn("row", F.monotonically_increasing_id()).withColumn("size", F.size("value")).checkpoint())
    n, asked = (v or 0 for v in rows.agg(F.count("*"), F.count_if("asks")).first())
    deal = lambda blocks: F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    row_blocks, query_blocks = n // block_rows + 1, asked // block_rows + 1
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    candidates = rows.select("row", "vec_id", "value", "size", deal(row_blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.filter("asks").select(
        F.col("row").alias("asking_row"), F.col("vec_id").alias("asking_id"), F.col("value").alias("asked"), "size", every(row_blocks).alias("block"), deal(query_blocks).alias("query_block"))

    def matrix(table: pa.Table, column: str) -> np.ndarray:
        return table[column].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)

    def compare(asking: pa.Table, block: pa.Table) -> pa.Table:
        columns = [[], [], [], []]
        if asking.num_rows and block.num_rows:
            ids, own = block["vec_id"].to_numpy(), block["row"].to_numpy()
            for i, (at, scores) in enumerate(best_rows(SortedLists(matrix(block, "value")), matrix(asking, "asked"), min(k + 1, len(own)))):
                other = own[at] != asking["asking_row"][i].as_py()
                at, scores = at[other], scores[other]
                best = np.lexsort((ids[at], -scores))[:k]
                for column, values in zip(columns, (np.full(len(best), asking["asking_row"][i].as_py()), np.full(len(best), asking["asking_id"][i].as_py()), ids[at[best]], scores[best])):
                    column.append(values)
        joined = [pa.array(np.concatenate(c).astype(np.int64) if c else np.zeros(0, np.int64)) for c in columns]
        return pa.Table.from_arrays(joined, ["row", "query_id", "vec_id", "score"])

    keys = ["size", "block", "query_block"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(compare, "row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
