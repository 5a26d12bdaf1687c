"""Rows dealt into shards along a Hilbert curve through several of their columns.

Each column is quantised at its own quantiles, in its own order, and the cells are walked
along the curve.  Neighbours on the curve are neighbours in every column, so a shard, and
each file in it, covers a small range of all of them and readers can skip the rest.  The
order is cut into runs whose lengths differ by one row at most.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BITS = 5
SHARDS = 16
ROWS_IN_PARTITION = 33  # bits that monotonically_increasing_id keeps for the row


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers (one column per dimension)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for i, axis in enumerate(axes):
            turned = (axis >> bit) & 1 == 1
            swap = np.where(turned, 0, (axes[0] ^ axis) & low)
            axes[i] = axes[i] ^ swap
            axes[0] = axes[0] ^ np.where(turned, low, swap)
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    flips = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((axes[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    index = np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | ((axis ^ flips) >> bit) & 1
    return index


def _numbered(packed: DataFrame, dimension: str, kind: str, name: str) -> DataFrame:
    """``packed`` with a number in the order of one of the row's columns; null comes first.

    Whole texts count: their distinct values are sorted, and each gets its place among them.
    """
    value = F.col("row")[dimension]
    if kind != "string":
        return packed.withColumn(name, F.coalesce(value.cast("double"), F.lit(-math.inf)))
    values = packed.select(value.alias("value")).where("value is not null").distinct()
    placed = (values.repartitionByRange("value").sortWithinPartitions("value")
                    .withColumn("place", F.monotonically_increasing_id().cast("double")).checkpoint())
    joined = packed.join(placed, value == F.col("value"), "left")
    return joined.select(*packed.columns, F.coalesce("place", F.lit(-1.0)).alias(name))


def curve_shards(rows: DataFrame, dimensions: Sequence[str], shards: int = SHARDS, bits: int = BITS,
                 ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with _curve (place on the curve), _shard (from 0) and _slot (place in the shard).

    ``ties`` orders rows of one cell, so that a cell with many rows spreads over tasks.  Columns of
    the three names are replaced.
    """
    kinds = dict(rows.dtypes)
    kept = [c for c in rows.columns if c not in ("_curve", "_shard", "_slot")]
    packed = rows.select(F.struct(*kept).alias("row"))
    numbers = [f"number{i}" for i in range(len(dimensions))]
    for dimension, name in zip(dimensions, numbers):
        packed = _numbered(packed, dimension, kinds[dimension], name)
    steps = [k / (1 << bits) for k in range(1, 1 << bits)]
    found = packed.agg(*(F.percentile_approx(n, steps, 10_000).alias(f"q{i}") for i, n in enumerate(numbers))).first()
    cuts = [np.unique(q) if q else np.empty(0) for q in found]

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = np.stack([np.searchsorted(q, c, "right") for q, c in zip(cuts, columns)], axis=1)
        return pd.Series(hilbert_index(cells, bits))

    order = [F.col("curve"), *(F.col("row")[t] for t in ties)]
    # The stored order is read twice below: once to count, once to number the rows.
    stored = (packed.select("row", curve(*numbers).alias("curve")).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("at", ROWS_IN_PARTITION)
    sizes = stored.groupBy(part.alias("part")).count()
    before = F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the stored order.
    starts = sizes.select("part", F.coalesce(before, F.lit(0)).alias("start"),
                          F.sum("count").over(Window.partitionBy()).alias("total"))
    ranked = (stored.withColumn("part", part).join(F.broadcast(starts), "part")
                    .withColumn("rank", F.col("start") + F.col("at") % (1 << ROWS_IN_PARTITION))
                    .withColumn("shard", F.expr(f"int(rank * {shards} div total)")))
    return ranked.select("row.*", F.col("curve").alias("_curve"), F.col("shard").alias("_shard"),
                         F.expr(f"rank - (shard * total + {shards - 1}) div {shards}").alias("_slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``curve_shards`` output as one folder per shard, with files that are runs of the curve."""
    (sharded.withColumn("_run", F.expr(f"_slot div {rows_per_file}"))
            .repartition("_shard", "_run").sortWithinPartitions("_shard", "_slot").drop("_run")
            .write.partitionBy("_shard").parquet(path))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, by its size, source and language."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        "source", "lang")
    return curve_shards(docs, ["size", "source", "lang"], ties=["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("_shard").alias("shard"),
        F.col("_slot").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), F.col("_curve").alias("curve"))
