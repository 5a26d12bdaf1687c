"""Reviews of a load: what landed that the reports can't read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.numbers import is_number
from gridlens.plans.capacity import capacity_text
from gridlens.sources.tables import read_table


def unreadable_texts(table: DataFrame, name: str, text: Column, period: str) -> DataFrame:
    """Measures of one table that aren't plain numbers, by pattern: any run of digits shows as one 9.

    Null stays null and differs from an empty text; case and blanks are kept.
    """
    bad = table.where(~F.coalesce(is_number(text), F.lit(False)))
    return bad.groupBy(F.lit(name).alias("table_name"), F.regexp_replace(text, "[0-9]+", "9").alias("pattern")).agg(
        F.count("*").alias("records"), F.min(F.col(period).cast("string")).alias("first_period"),
        F.max(F.col(period).cast("string")).alias("last_period"))


def unreadable_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of measure texts that count as zero or missing because they aren't plain numbers, per table."""
    measures = {"generation_records": (F.col("generation"), "period"), "generator_snapshots": (capacity_text(), "period"),
                "consumption_records": (F.col("value"), "period"), "capacity_statements": (F.col("Value"), "YYYYMM")}
    found = [unreadable_texts(read_table(spark, data_dir, name), name, text, period)
             for name, (text, period) in measures.items()]
    return reduce(DataFrame.unionByName, found)
