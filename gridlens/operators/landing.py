"""Latest landing per key, and tables that landed batches are appended to.

Landed records repeat (exact copies), are revised (a later landing of the same
key with a new figure) and arrive late.  The current view of a table keeps, per
key, the record with the greatest landing time.  This is an aggregate with
``max_by``, so Spark combines repeats map-side before the shuffle, and a key
that lands many times never becomes one large group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

FIXED_WIDTH = {"boolean", "tinyint", "smallint", "int", "bigint", "float", "double", "date", "timestamp"}
Columns = Sequence[str] | Mapping[str, Column | str]


def _named(columns: Columns) -> list[Column]:
    if isinstance(columns, Mapping):
        return [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()]
    return [F.col(c) for c in columns]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: str = "fetched_at",
                   columns: Columns | None = None) -> DataFrame:
    """One row per key with the columns of its latest landing (greatest ``order``).

    Rows equal in the key and the landing time are copies, so ties are harmless.
    ``columns`` lists what to keep (names, or a mapping of name to expression
    evaluated before the shuffle); by default every non-key column.
    """
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    payload = _named(columns)
    names = list(columns.keys()) if isinstance(columns, Mapping) else list(columns)
    fixed = all(kind in FIXED_WIDTH for _, kind in df.select(*payload).dtypes)
    if fixed or len(payload) == 1:
        # Spark aggregates these by hash; a struct or several texts would need a sort.
        return df.groupBy(*keys).agg(*(F.max_by(p, order).alias(n) for p, n in zip(payload, names)))
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.`{n}`").alias(n) for n in names])


def append_batch(batch: DataFrame, table_path: str, partition: tuple[str, Column]) -> None:
    """Add a batch of landed rows to the table at ``table_path``; nothing there is rewritten.

    ``partition`` is a name and an expression derived from the key, such as the year of the
    month.  A batch that was stopped halfway, or comes again, does no harm: whoever reads the
    table takes the latest landing of each key.
    """
    name, expr = partition
    batch.withColumn(name, expr).hint("rebalance", name).write.mode("append").partitionBy(name).parquet(table_path)


def read_current(spark: SparkSession, table_path: str, schema: StructType, keys: Sequence[str],
                 order: str = "fetched_at", partitions: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """The latest landing of every key in a table of appended batches, in the declared column order.

    ``partitions`` names the values of a partition column to read; the others' files aren't opened.
    A table without any batch yet is empty.
    """
    wanted = partitions or {}
    read = StructType([*schema.fields, *(StructField(name, StringType()) for name in wanted)])
    try:
        landed = spark.read.schema(read).parquet(table_path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    for name, values in wanted.items():
        landed = landed.where(F.col(name).isin(list(values)))
    return latest_per_key(landed.select(*schema.fieldNames()), keys, order).select(*schema.fieldNames())


def compact(spark: SparkSession, table_path: str, new_path: str, schema: StructType, keys: Sequence[str],
            order: str, partition: tuple[str, Column]) -> None:
    """Write the current rows of a table to a new path; switch readers and writers to it afterwards."""
    append_batch(read_current(spark, table_path, schema, keys, order), new_path, partition)
