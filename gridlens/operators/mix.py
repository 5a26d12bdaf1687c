"""Shares of a mix, stacked bands, rankings and top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.text import map_values


def share_of_total(df: DataFrame, group: Sequence[str], value: str, out: str = "share",
                   scale: float = 1.0) -> DataFrame:
    """``value`` over the sum of its group's non-null values (times ``scale``); null when the sum is 0."""
    total = F.sum(value).over(Window.partitionBy(*group))
    share = F.when(total != 0, F.col(value) / total)
    if scale != 1.0:
        share = share * F.lit(float(scale))
    return df.withColumn(out, share)


def ordinal_of(column: str, order: Sequence[str]) -> Column:
    """1-based position of the column's value in ``order`` (0 when absent)."""
    return F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column))


def stack_bands(df: DataFrame, group: Sequence[str], order: Column, value: str,
                lower: str = "lower", upper: str = "upper") -> DataFrame:
    """Stacked-area edges: ``lower`` sums earlier values in ``order`` (nulls as 0), ``upper`` adds its own."""
    w = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce(F.col(value), F.lit(0.0))
    return (df.withColumn(lower, F.coalesce(F.sum(filled).over(w), F.lit(0.0)))
              .withColumn(upper, F.col(lower) + filled))


def rank_rows(df: DataFrame, group: Sequence[str], order: Sequence[Column], out: str = "rank"
              ) -> DataFrame:
    """Dense 1..n numbering within each group by ``order`` (give a tie-break so it is total)."""
    w = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def top_k(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
          out: str = "rank", buckets: int = 32, bucket_by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, numbered 1..k.

    Two phases: the top ``k`` within (group, bucket), where a bucket is a hash of
    ``bucket_by``, then the top ``k`` of those per group.  A group holding a large
    part of all rows is thus ranked by many tasks, and the final window sees at
    most ``k x buckets`` rows per group.
    """
    if buckets > 1 and bucket_by:
        bucket = F.pmod(F.xxhash64(*[F.col(c) for c in bucket_by]), F.lit(buckets))
        w1 = Window.partitionBy(*group, bucket).orderBy(*order)
        df = df.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    ranked = rank_rows(df, group, order, out)
    return ranked.where(F.col(out) <= k)


def period_mix_shares(rows: DataFrame, mapping: dict[str, str], category: str = "code",
                      keys: Sequence[str] = (), period: str = "year", value: str = "value"
                      ) -> DataFrame:
    """(keys..., period, source, value, share) for the sources present in each period.

    ``mapping`` sends a row's category to a source; unmapped rows are dropped
    before the sum.  The share is the source's value over its period's total,
    null when that total is 0.
    """
    mapped = rows.select(*keys, period, map_values(category, mapping).alias("source"), value)
    totals = (mapped.where(F.col("source").isNotNull())
                    .groupBy(*keys, period, "source").agg(F.sum(value).alias("value")))
    return share_of_total(totals, [*keys, period], "value").select(
        *keys, period, "source", "value", "share")
