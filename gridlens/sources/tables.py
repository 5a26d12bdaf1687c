"""Reading landed tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.session import data_path
from gridlens.sources.schemas import SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(data_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def read_csv_table(spark: SparkSession, path: str, columns: dict[str, str]) -> DataFrame:
    """Read CSV exports with a header, binding columns by (trimmed) header name, not position.

    Every cell is read as text and then cast to the type given in ``columns``
    (name -> Spark SQL type); a cell that does not cast becomes null.  Headers
    are trimmed first, so padded names such as ' Value ' still bind.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    trimmed = raw.toDF(*[c.strip() for c in raw.columns])
    missing = [c for c in columns if c not in trimmed.columns]
    if missing:
        raise ValueError(f"columns {missing} not in {path}; have {trimmed.columns}")
    return trimmed.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in columns.items()])
