"""Streaming upserts of landed records, and monthly totals kept correct under revisions.

Landed records are read as a file stream in landing order.  Each micro-batch
is appended with ``foreachBatch`` to a current table partitioned by the year of
the record's month; readers take the latest landing per key.  Give a job the same
folder again and it goes on where it stopped.
The stream's checkpoint records which files were processed; a batch that is
replayed after a restart is applied again with the same result, so a restart
neither loses nor doubles records.  No record is dropped for lateness: there
is no watermark, because a revision may land years after its month, and the
state lives in the current table, not in the stream.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from gridlens.functions.text import map_values
from gridlens.operators.landing import append_batch, read_current
from gridlens.plans.capacity import SNAPSHOT_KEY
from gridlens.plans.generation import RECORD_KEY
from gridlens.plans.landing import (
    CURRENT_GENERATION,
    CURRENT_GENERATORS,
    year_partition,
    typed_generation,
    typed_generators,
)
from gridlens.session import work_path
from gridlens.sources.schemas import GENERATION_RECORDS, GENERATOR_SNAPSHOTS
from gridlens.vocab import FUEL_CODE_SOURCES


MONTHLY_TOTALS = StructType([
    StructField("location", StringType()), StructField("period", StringType()),
    StructField("source", StringType()), StructField("value", DoubleType()),
    StructField("batch", LongType()),
])


def landed_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None = None
                  ) -> DataFrame:
    """A file stream of landed Parquet records (a folder, or a glob of files)."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_until_caught_up(stream: DataFrame, apply: Callable[[DataFrame, int], None],
                        checkpoint: str) -> None:
    """Process everything landed so far in micro-batches, then stop (restartable)."""
    query = (stream.writeStream.foreachBatch(apply)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def stream_current_generation(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Stream landed generation records into the current plant-fuel-month table; return it."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(typed_generation(batch), table_path, year_partition())

    run_until_caught_up(landed_stream(spark, source, GENERATION_RECORDS, files_per_batch),
                        apply, checkpoint)
    return read_current(spark, table_path, CURRENT_GENERATION, RECORD_KEY).drop("generation_units")


def stream_current_generators(spark: SparkSession, source: str, table_path: str, checkpoint: str,
                              files_per_batch: int | None = None) -> DataFrame:
    """Stream landed inventory records into the current generator-month table; return it."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        append_batch(typed_generators(batch), table_path, year_partition())

    run_until_caught_up(landed_stream(spark, source, GENERATOR_SNAPSHOTS, files_per_batch),
                        apply, checkpoint)
    current = read_current(spark, table_path, CURRENT_GENERATORS, SNAPSHOT_KEY)
    return current.select("period", "plant_id", "generator_id", "technology", "capacity_mw",
                          "fetched_at")


def monthly_totals_of(current: DataFrame) -> DataFrame:
    """(location, period, source, value) from current generation records of mapped fuel codes."""
    mapped = current.where(F.col("fueltypeid").isin(list(FUEL_CODE_SOURCES)))
    return mapped.groupBy(
        "location", "period", map_values("fueltypeid", FUEL_CODE_SOURCES).alias("source"),
    ).agg(F.sum(F.coalesce("generation", F.lit(0.0))).alias("value"))


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """(location, period, source, value): of every month, only what the latest batch wrote for it.

    A month is always written whole, so a state that has lost its records leaves no old total behind.
    A batch that was written twice after a stop counts once.
    """
    written = spark.read.schema(MONTHLY_TOTALS).parquet(totals_path)
    latest = written.groupBy("period").agg(F.max("batch").alias("batch"))
    return written.join(latest, ["period", "batch"], "left_semi").groupBy("location", "period", "source").agg(
        F.max("value").alias("value"))


def stream_monthly_totals(spark: SparkSession, source: str, table_path: str, totals_path: str,
                          checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream generation records and keep monthly totals per state and source up to date.

    Each micro-batch is appended to the current records; the months it holds are then summed
    anew from the years that it touches, and appended to the totals with the batch's number.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        mapped = typed_generation(batch.where(F.col("fueltypeid").isin(list(FUEL_CODE_SOURCES))))
        append_batch(mapped, table_path, year_partition())
        name, year = year_partition()
        years = [r[0] for r in mapped.select(year).distinct().collect()]
        current = read_current(batch.sparkSession, table_path, CURRENT_GENERATION, RECORD_KEY, partitions={name: years})
        touched = current.join(mapped.select("period").distinct(), "period", "left_semi")
        (monthly_totals_of(touched).withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("append").parquet(totals_path))

    run_until_caught_up(landed_stream(spark, source, GENERATION_RECORDS, files_per_batch),
                        apply, checkpoint)
    return read_totals(spark, totals_path)


def _landed_glob(data_dir: str, table: str) -> str:
    """One landed table in a data folder, as a pattern: a stream takes no path of a single file."""
    return os.path.join(data_dir, f"{{{table}}}.parquet")


def stream_generation_current(spark: SparkSession, data_dir: str,
                              folder: str | None = None) -> DataFrame:
    """Streaming upsert of landed generation records into the current plant-fuel-month table."""
    base = folder or work_path(spark, "stream", "generation_current")
    return stream_current_generation(spark, _landed_glob(data_dir, "generation_records"),
                                     f"{base}/table", f"{base}/checkpoint")


def stream_generator_current(spark: SparkSession, data_dir: str,
                             folder: str | None = None) -> DataFrame:
    """Streaming upsert of landed inventory records into the current generator-month table."""
    base = folder or work_path(spark, "stream", "generator_current")
    return stream_current_generators(spark, _landed_glob(data_dir, "generator_snapshots"),
                                     f"{base}/table", f"{base}/checkpoint")


def stream_monthly_generation_totals(spark: SparkSession, data_dir: str,
                                     folder: str | None = None) -> DataFrame:
    """Streaming monthly generation per state and source, correct under late and revised records."""
    base = folder or work_path(spark, "stream", "monthly_totals")
    return stream_monthly_totals(spark, _landed_glob(data_dir, "generation_records"),
                                 f"{base}/current", f"{base}/totals", f"{base}/checkpoint")
