"""Landing jobs: apply landed records to current tables, latest landing per key wins.

A landing job reads a batch of landed records with the declared schema,
quarantines records whose measure is present but not a number (with the
record and a reason), types the measure, and appends the batch to the current
table, partitioned by the year of the record's month.  Readers take the latest
landing of each key, so batches may arrive in any order, come again, or be
stopped halfway and repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gridlens.functions.numbers import is_number, to_number
from gridlens.operators.landing import append_batch, read_current
from gridlens.plans.capacity import SNAPSHOT_KEY, capacity_text
from gridlens.plans.generation import RECORD_KEY
from gridlens.session import work_path
from gridlens.sources.schemas import GENERATION_RECORDS, GENERATOR_SNAPSHOTS
from gridlens.sources.tables import read_table

def year_partition() -> tuple[str, Column]:
    """The partition of a current table: the year of the record's month."""
    return "year", F.substring("period", 1, 4)


CURRENT_GENERATION = StructType([
    *[GENERATION_RECORDS[n] for n in ("period", "plant_id", "fueltypeid", "location", "sectorid")],
    StructField("generation", DoubleType(), True),
    *[GENERATION_RECORDS[n] for n in ("generation_units", "fetched_at")],
])

CURRENT_GENERATORS = StructType([
    *[GENERATOR_SNAPSHOTS[n] for n in ("period", "plant_id", "generator_id", "stateid",
                                       "technology", "status")],
    StructField("capacity_mw", DoubleType(), True),
    StructField("winter_capacity_mw", DoubleType(), True),
    GENERATOR_SNAPSHOTS["fetched_at"],
])


def typed_generation(records: DataFrame) -> DataFrame:
    """Landed generation records in the current table's shape: generation as a number, else null."""
    return records.select(
        "period", "plant_id", "fueltypeid", "location", "sectorid",
        to_number("generation").alias("generation"), "generation_units", "fetched_at")


def quarantined_generation(records: DataFrame) -> DataFrame:
    """Landed generation records whose generation is present but not a number, with a reason."""
    bad = records.where(F.col("generation").isNotNull() & ~is_number("generation"))
    return bad.withColumn("reason", F.concat(F.lit("generation is not a number: '"),
                                             F.col("generation"), F.lit("'")))


def typed_generators(snapshots: DataFrame) -> DataFrame:
    """Landed inventory records in the current table's shape, capacities as numbers or null."""
    return snapshots.select(
        "period", "plant_id", "generator_id", "stateid", "technology", "status",
        to_number(capacity_text()).alias("capacity_mw"),
        to_number("net_winter_capacity_mw").alias("winter_capacity_mw"), "fetched_at")


def quarantined_generators(snapshots: DataFrame) -> DataFrame:
    """Landed inventory records whose capacity text is present but not a number, with a reason."""
    text = capacity_text()
    bad = snapshots.where(text.isNotNull() & ~is_number(text))
    return bad.withColumn("reason", F.concat(F.lit("capacity is not a number: '"), text, F.lit("'")))


def land_generation_batch(batch: DataFrame, table_path: str,
                          quarantine_path: str) -> None:
    """Apply one batch of landed generation records to the current table and the quarantine."""
    append_batch(quarantined_generation(batch), quarantine_path, year_partition())
    append_batch(typed_generation(batch), table_path, year_partition())


def land_generator_batch(batch: DataFrame, table_path: str,
                         quarantine_path: str) -> None:
    """Apply one batch of landed inventory records to the current table and the quarantine."""
    append_batch(quarantined_generators(batch), quarantine_path, year_partition())
    append_batch(typed_generators(batch), table_path, year_partition())


def land_generation_records(spark: SparkSession, data_dir: str, table_path: str | None = None,
                            quarantine_path: str | None = None) -> DataFrame:
    """Land all generation records into the current plant-fuel-month table and return it."""
    table_path = table_path or work_path(spark, "current", "generation_records")
    quarantine_path = quarantine_path or f"{table_path}_quarantine"
    land_generation_batch(read_table(spark, data_dir, "generation_records"),
                          table_path, quarantine_path)
    return read_current(spark, table_path, CURRENT_GENERATION, RECORD_KEY)


def land_generator_snapshots(spark: SparkSession, data_dir: str, table_path: str | None = None,
                             quarantine_path: str | None = None) -> DataFrame:
    """Land all inventory records into the current generator-month table and return it."""
    table_path = table_path or work_path(spark, "current", "generator_snapshots")
    quarantine_path = quarantine_path or f"{table_path}_quarantine"
    land_generator_batch(read_table(spark, data_dir, "generator_snapshots"),
                         table_path, quarantine_path)
    return read_current(spark, table_path, CURRENT_GENERATORS, SNAPSHOT_KEY)
