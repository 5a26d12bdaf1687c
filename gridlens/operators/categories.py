"""Categories: completing a category axis, first-match resolution of names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.text import map_values


def complete_categories(totals: DataFrame, keys: Sequence[str], period: str, category: str,
                        value: str, categories: Sequence[str], fill: str = "absent") -> DataFrame:
    """Give each group's periods one row per listed category.

    ``totals`` holds at most one row per (keys, period, category); a group's
    periods are those with any row in ``totals`` (listed category or not), and
    whether a category occurs in a group is judged over all of its rows.
    Categories not in the list get no rows.  ``fill`` decides what a missing
    cell becomes:

    - ``"absent"``: a category missing from the whole group is 0, one missing
      only in some periods is null;
    - ``"all"``: every missing cell is 0;
    - ``"none"``: every missing cell is null;
    - ``"present"``: only categories occurring somewhere in the group get rows;
      missing cells are null.

    Each input row is expanded into one row per listed category (its own value
    in its own category, nulls elsewhere) and the expansion is summed back per
    cell, so the input is read once and no separate grid of periods is built.
    This runs on aggregated data: a handful of rows per period.
    """
    group = [*keys, period]
    own = F.col(category)
    cells = [F.struct(F.lit(c).alias(category),
                      F.when(own == F.lit(c), F.col(value)).cast("double").alias("_v"),
                      F.coalesce(own == F.lit(c), F.lit(False)).alias("_present"))
             for c in categories]
    expanded = totals.select(*group, F.explode(F.array(*cells)).alias("_c")).select(*group, "_c.*")
    combined = (expanded.groupBy(*group, category)
                        .agg(F.sum("_v").alias("_v"), F.max("_present").alias("_present")))
    if fill == "all":
        out = combined.withColumn(value, F.coalesce("_v", F.lit(0.0)))
    elif fill == "none":
        out = combined.withColumn(value, F.col("_v"))
    elif fill in ("absent", "present"):
        anywhere = F.max("_present").over(Window.partitionBy(*keys, category))
        out = combined.withColumn("_anywhere", anywhere)
        if fill == "absent":
            out = out.withColumn(value, F.when(F.col("_present"), F.col("_v"))
                                          .when(~F.col("_anywhere"), F.lit(0.0)))
        else:
            out = out.where("_anywhere").withColumn(value, F.col("_v"))
    else:
        raise ValueError(f"unknown fill rule {fill!r}")
    return out.select(*group, category, value)


def first_match(catalog: DataFrame, targets: Sequence[str], name: str = "name",
                position: str = "position", columns: Sequence[str] = ("id", "name", "position")
                ) -> DataFrame:
    """For each target, the catalog row with the smallest position whose name contains it, ignoring case.

    Targets without a match are skipped; one row may serve several targets.  The
    targets are a short literal list, exploded onto the catalog rows, so this is
    a filter and an aggregate, not a join.
    """
    tagged = catalog.withColumn("target", F.explode(F.array(*[F.lit(t) for t in targets])))
    matching = tagged.where(F.lower(F.col(name)).contains(F.lower(F.col("target"))))
    best = matching.groupBy("target").agg(
        F.min_by(F.struct(*columns), F.col(position)).alias("_m"))
    return best.select("target", *[F.col(f"_m.{c}").alias(c) for c in columns])


def fold_children(rows: DataFrame, category: str, children: Mapping[str, str]) -> DataFrame:
    """Relabel child categories as their parents, but only where the parent occurs itself.

    ``children`` maps each child to its parent.  Whether a parent occurs is judged over the whole
    table; children of one that doesn't are dropped.  Meant for aggregated rows: all rows of a
    category meet in one group.
    """
    parent = map_values(category, children)
    own = F.max(parent.isNull()).over(Window.partitionBy(F.coalesce(parent, F.col(category))))
    return (rows.withColumn("_own", own).where(parent.isNull() | F.col("_own"))
                .withColumn(category, F.coalesce(parent, F.col(category))).drop("_own"))
