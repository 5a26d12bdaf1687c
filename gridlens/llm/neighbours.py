"""Approximate nearest neighbours by largest inner product.

Vectors get one more component that turns inner products into distances, and are projected to
a few random directions, where a kd-tree holds them.  A query takes the tree's leaves in order
of their projected distance and computes true inner products there.  A projected distance is
the true one times a chi-square variable, so the search stops once a vector closer than the
neighbours found would, with the wanted confidence, have come up already.

Candidates and queries meet block by block; every query sees every block.  A block of queries is
large, since each one costs a copy of all vectors, and is searched a slice at a time.  Vectors that are
null, zero or not finite take no part.  Of rows with one id the smallest vector counts.
Vectors of different lengths are not compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

NEIGHBOURS = 20
DIRECTIONS = 8
CONFIDENCE = 0.97
LEAF = 256
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 20_000
QUERIES_AT_ONCE = 1_000


def chi_square_bound(confidence: float, degrees: int) -> float:
    """The value that a chi-square variable with an even number of degrees stays below with this chance."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (x, high) if 1 - above < confidence else (low, x)
    return high


def _leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Leaves of a kd-tree that halves the widest side at its median."""
    if len(rows) <= LEAF:
        return [rows]
    held = points[rows]
    side = int(np.argmax(held.max(0) - held.min(0)))
    order = rows[np.argsort(held[:, side], kind="stable")]
    return _leaves(points, order[:len(order) // 2]) + _leaves(points, order[len(order) // 2:])


class ProjectedVectors:
    """A block of vectors with the kd-tree of their projections, built once for many slices of queries."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        squares = np.einsum("ij,ij->i", vectors, vectors)
        self.vectors, self.ids, self.largest = vectors, ids, squares.max()
        self.directions = np.random.default_rng(5).standard_normal((vectors.shape[1] + 1, DIRECTIONS))
        points = np.column_stack([vectors, np.sqrt(self.largest - squares)]) @ self.directions
        self.leaves = _leaves(points, np.arange(len(points)))
        self.corners = [(points[leaf].min(0), points[leaf].max(0)) for leaf in self.leaves]

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, confidence: float = CONFIDENCE
               ) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its ``k`` best: query id, ids, inner products (best first)."""
        vectors, ids, leaves = self.vectors, self.ids, self.leaves
        targets = queries @ self.directions[:-1]
        gaps = np.column_stack([(np.maximum(0, np.maximum(low - targets, targets - high)) ** 2).sum(1)
                                for low, high in self.corners])
        order = np.argsort(gaps, axis=1)
        bound = chi_square_bound(confidence, DIRECTIONS)
        scores = np.full((len(queries), len(vectors)), -np.inf)
        best = np.full((len(queries), k), -np.inf)
        own = np.einsum("ij,ij->i", queries, queries) + self.largest
        active = np.arange(len(queries))
        for step in range(len(leaves)):
            at = order[active, step]
            # The distance that the last of the k neighbours found so far has.
            active = active[gaps[active, at] < bound * np.maximum(0, own[active] - 2 * best[active, 0]) + 1e-9]
            at = order[active, step]
            for i in np.unique(at):
                who, leaf = active[at == i], leaves[i]
                found = queries[who] @ vectors[leaf].T
                found[query_ids[who][:, None] == ids[leaf][None, :]] = -np.inf
                scores[np.ix_(who, leaf)] = found
                best[who] = np.partition(np.concatenate([best[who], found], axis=1), -k, axis=1)[:, -k:]
                best[who, 0] = best[who].min(1)
        out = []
        for i, query in enumerate(queries):
            near = np.flatnonzero((scores[i] >= best[i].min() - 1e-9) & (scores[i] > -np.inf))
            exact = np.einsum("ij,j->i", vectors[near], query)
            first = np.lexsort((ids[near], -exact))[:k]
            out.append((query_ids[i], ids[near][first], exact[first]))
        return out


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS,
                       confidence: float = CONFIDENCE) -> DataFrame:
    """The nearest found for each query: query_id, rank (from 1), vec_id, score; ties to the smaller vec_id.

    Both tables need vec_id and embedding.  A query's own id is not among its neighbours.
    """
    def usable(rows: DataFrame, size: int, name: str) -> DataFrame:
        values = F.col("embedding").cast("array<double>")
        rows = rows.select(F.col("vec_id").cast("long"), values.alias("embedding")).where(
            F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
            & F.exists("embedding", lambda x: x != 0))
        rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).checkpoint()
        blocks = max(1, -(-rows.count() // size))
        return rows.select("*", F.size("embedding").alias("size"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(name)), blocks

    held, held_blocks = usable(vectors, BLOCK_VECTORS, "held")
    asked, asked_blocks = usable(queries, BLOCK_QUERIES, "asked")
    held = held.withColumn("asked", F.explode(F.expr(f"sequence(0L, {asked_blocks - 1}L)")))
    asked = asked.withColumn("held", F.explode(F.expr(f"sequence(0L, {held_blocks - 1}L)")))
    keys = ["size", "held", "asked"]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            index = ProjectedVectors(_matrix(left["embedding"]), left["vec_id"].to_numpy())
        for start in range(0, right.num_rows if left.num_rows else 0, QUERIES_AT_ONCE):
            part = right.slice(start, QUERIES_AT_ONCE)
            found += index.search(_matrix(part["embedding"]), part["vec_id"].to_numpy(), k, confidence)
        return pa.table({
            "query_id": pa.array([q for q, i, _ in found for _ in i], pa.int64()),
            "vec_id": pa.array([v for _, i, _ in found for v in i], pa.int64()),
            "score": pa.array([x for _, _, s in found for x in s], pa.float64())})

    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all other vectors for each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
