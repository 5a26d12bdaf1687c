"""Reshaping: wide measure columns to long rows, unique pivots, uniqueness guards."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_columns(df: DataFrame, ids: Sequence[str], columns: Mapping[str, str],
                    name: str = "source", value: str = "value",
                    ordinal: str | None = None) -> DataFrame:
    """Wide measure columns to rows (ids..., name, value[, ordinal]); nulls are kept.

    ``columns`` maps a column to the label it becomes; ``ordinal`` numbers them
    from 1 in the mapping's order.
    """
    entries = []
    for i, (col, label) in enumerate(columns.items(), start=1):
        fields = [F.lit(label).alias(name), F.col(f"`{col}`").cast("double").alias(value)]
        if ordinal:
            fields.append(F.lit(i).alias(ordinal))
        entries.append(F.struct(*fields))
    out_cols = [name, value] + ([ordinal] if ordinal else [])
    return (df.select(*ids, F.explode(F.array(*entries)).alias("_e"))
              .select(*ids, *[F.col(f"_e.{c}").alias(c) for c in out_cols]))


def unique_rows(df: DataFrame, keys: Sequence[str], values: Sequence[str], what: str) -> DataFrame:
    """One row per key; two rows with the same key are an error.

    The check raises when a duplicated key's values are computed, so it holds
    for every query that uses them.
    """
    def guarded(c: str):
        message = F.concat(F.lit(f"duplicate {what}: "),
                           F.to_json(F.struct(*[F.col(k) for k in keys])))
        return F.when(F.col("_n") > 1, F.raise_error(message)).otherwise(F.col(f"_v_{c}")).alias(c)

    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.any_value(c).alias(f"_v_{c}") for c in values])
    return grouped.select(*keys, *[guarded(c) for c in values])


def pivot_unique(df: DataFrame, index: Sequence[str], column: str, value: str,
                 categories: Mapping[str, str], what: str) -> DataFrame:
    """One row per index with one column per category; no aggregation.

    ``categories`` maps a category value to its output column.  Two rows with the
    same index and category are an error; a missing cell is null.  Written as one
    conditional aggregate, so there is a single shuffle and no value discovery.
    """
    out = []
    for cat, col in categories.items():
        hit = F.col(column) == F.lit(cat)
        message = F.concat(F.lit(f"duplicate {what} {cat} at "),
                           F.to_json(F.struct(*[F.col(k) for k in index])))
        out.append(F.when(F.count_if(hit) > 1, F.raise_error(message))
                    .otherwise(F.max(F.when(hit, F.col(value)))).alias(col))
    return df.groupBy(*index).agg(*out)


def pivot_sum(df: DataFrame, index: Sequence[str], column: str, value: str,
              categories: Mapping[str, str]) -> DataFrame:
    """One row per index with the sum of each category's values in a column of its own; null without any."""
    return df.groupBy(*index).agg(*(F.sum(F.when(F.col(column) == category, F.col(value))).alias(name)
                                    for category, name in categories.items()))


def select_present(df: DataFrame, renames: Mapping[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Keep ``keep`` plus the columns of ``renames`` that exist, renamed; absent ones are skipped.

    Landed tables gain and lose optional columns between releases; a report that
    tolerates that selects what is there instead of failing.
    """
    present = [F.col(f"`{old}`").alias(new) for old, new in renames.items() if old in df.columns]
    return df.select(*[F.col(f"`{c}`") for c in keep], *present)


def resolve_column(df: DataFrame, candidates: Sequence[str]) -> str:
    """The first of ``candidates`` that the table has; an error naming them all if none does."""
    for name in candidates:
        if name in df.columns:
            return name
    raise ValueError(f"none of the columns {list(candidates)} is present; have {df.columns}")
