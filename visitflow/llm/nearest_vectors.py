"""Approximate nearest neighbours by low-dimensional stable projections.

Vectors are projected to a few dimensions with random normal directions. The squared projected distance of two
vectors, over their squared true distance, then follows a chi-square distribution, whatever the vectors. The
projections are indexed by a kd-tree. For each query, leaves are taken in order of projected distance and their
vectors measured exactly, until any vector as near as the current k-th one would, with high probability, already
have come up.

Candidates and queries are dealt into blocks of bounded size, and every pair of blocks is searched by one task.
"""

from __future__ import annotations

from math import ceil, exp

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Projected dimensions; an even number.
DIMENSIONS = 8
#: The search stops once a better neighbour would have been found with this probability.
CONFIDENCE = 0.98
LEAF_ROWS = 64
BLOCK_ROWS = 20_000
QUERY_ROWS = 2_000


def chi_square_quantile(probability: float, dimensions: int = DIMENSIONS) -> float:
    """The value that a chi-square variable with an even number of dimensions stays below with `probability`."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        x = (low + high) / 2
        term = total = 1.0
        for i in range(1, dimensions // 2):
            term *= x / 2 / i
            total += term
        low, high = (x, high) if 1 - exp(-x / 2) * total < probability else (low, x)
    return low


class ProjectedTree:
    """A kd-tree over the projections of some vectors: rows grouped into leaves, with a box around each leaf."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.directions = np.random.default_rng(11).standard_normal((vectors.shape[1], DIMENSIONS))
        points = vectors @ self.directions
        self.leaves: list[np.ndarray] = []
        todo = [np.arange(len(points))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF_ROWS:
                self.leaves.append(rows)
                continue
            spread = np.ptp(points[rows], axis=0)
            rows = rows[np.argpartition(points[rows, spread.argmax()], len(rows) // 2)]
            todo += [rows[: len(rows) // 2], rows[len(rows) // 2 :]]
        self.low = np.array([points[r].min(axis=0) for r in self.leaves])
        self.high = np.array([points[r].max(axis=0) for r in self.leaves])

    def nearest(self, query: np.ndarray, excluded: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and distances of the `k` nearest vectors found, ties to the smaller id."""
        point = query @ self.directions
        gaps = np.maximum(np.maximum(self.low - point, point - self.high), 0)
        gaps = (gaps * gaps).sum(axis=1)
        order, limit = np.argsort(gaps), chi_square_quantile(CONFIDENCE)
        slack = 1e-9 * float(point @ point)
        rows, distances = np.zeros(0, np.int64), np.zeros(0)
        for i in range(0, len(order), 4):
            if len(rows) == k and gaps[order[i]] > limit * distances[-1] ** 2 + slack:
                break
            fresh = np.concatenate([self.leaves[leaf] for leaf in order[i : i + 4]])
            fresh = fresh[~excluded[fresh]]
            found = np.sqrt(((self.vectors[fresh] - query) ** 2).sum(axis=1))
            rows, distances = np.r_[rows, fresh], np.r_[distances, found]
            best = np.lexsort((ids[rows], distances))[:k]
            rows, distances = rows[best], distances[best]
        return rows, distances


def _usable(vector: Column) -> Column:
    """Whether a vector has finite components only, and one that is not zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _vectors(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The `k` nearest vectors found for each query, by Euclidean distance.

    Both tables have `vec_id` and `embedding`. Columns of the result: `query_id`, `rank` from 1, `vec_id`, `score`
    (the distance); ties go to the smaller `vec_id`. Rows with the query's own id are no candidates. Vectors that
    are null or zero, or hold null or non-finite components, take no part, nor do rows without an id. Vectors are
    only compared with those of the same length. Of several queries with one id, one is searched.
    """
    vector = F.col("embedding").cast("array<double>")
    kept = [df.where(F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")).where(_usable(F.col("vector"))) for df in (vectors, queries)]
    kept[1] = kept[1].dropDuplicates(["vec_id"])
    candidate_blocks, query_blocks = (max(1, ceil(df.count() / n)) for df, n in zip(kept, (BLOCK_ROWS, QUERY_ROWS), strict=True))
    keys = ["size", "candidates", "queries"]

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).cast("int")
        return df.select("*", F.size("vector").alias("size"), block.alias(own), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(left) and len(right):
            ids, tree = left["vec_id"].to_numpy(), ProjectedTree(_vectors(left))
            for query_id, query in zip(right["vec_id"].to_numpy(), _vectors(right), strict=True):
                rows, distances = tree.nearest(query, ids == query_id, ids, k)
                found.append((np.full(len(rows), query_id), ids[rows], distances))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    left = dealt(kept[0], "candidates", candidate_blocks, "queries", query_blocks)
    right = dealt(kept[1], "queries", query_blocks, "candidates", candidate_blocks)
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score double")
    # A query has at most `k` rows from each block of candidates.
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
