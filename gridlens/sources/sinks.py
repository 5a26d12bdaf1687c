"""Writing results: tables for downstream jobs and the wide CSV for spreadsheets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] | None = None,
                mode: str = "overwrite") -> str:
    """Write a result as a Parquet table (optionally partitioned); returns the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_wide_csv(wide: DataFrame, path: str, index: str, columns: Sequence[str]) -> str:
    """Write one CSV file with a header, one line per index value in ascending order.

    The result is small (one line per period), so it goes through one task to
    make a single ordered file.
    """
    (wide.select(index, *[F.col(f"`{c}`") for c in columns])
         .repartition(1)
         .sortWithinPartitions(index)
         .write.mode("overwrite")
         .option("header", True)
         .csv(path))
    return path
