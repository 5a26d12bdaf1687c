"""The generator fleet over time: spells of one state, outages, ages, and months that contradict each other.

All reports read the current inventory record of each generator and month, the latest landing.
Spells are found per generator or plant, over one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.numbers import to_number
from gridlens.functions.text import map_values, year_prefix
from gridlens.operators.landing import latest_per_key
from gridlens.operators.spells import month_number, number_spells, unchanged_spells
from gridlens.plans.capacity import GENERATOR, SNAPSHOT_KEY, capacity_text, is_december
from gridlens.plans.generation import PUBLISHED_TOTAL_CODE, RECORD_KEY
from gridlens.session import work_path
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import read_table
from gridlens.vocab import TECHNOLOGY_SOURCES

OPERATING, STANDBY, OUT_OF_SERVICE = "OP", "SB", "OS"


def out_of_service_spells_of(snapshots: DataFrame) -> DataFrame:
    """One row per run of months in which a generator's current record says out of service.

    ``mw`` is the capacity in the last month; ``ongoing`` tells whether that is the table's latest.
    """
    latest_month = snapshots.select(F.max("period")).scalar()
    current = latest_per_key(snapshots, SNAPSHOT_KEY, "fetched_at",
                             {"mw": to_number(capacity_text(), 0.0), "out": F.col("status") == OUT_OF_SERVICE})
    spells = number_spells(current.where("out"), GENERATOR).groupBy(*GENERATOR, "spell").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count("*").alias("months"), F.max_by("mw", "period").alias("mw"))
    return spells.select(*GENERATOR, "first_period", "last_period", "months", "mw",
                         (F.col("last_period") == latest_month).alias("ongoing"))


def out_of_service_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells in which a generator was out of service month after month, with length and capacity."""
    return out_of_service_spells_of(read_table(spark, data_dir, "generator_snapshots"))


def generator_history_of(snapshots: DataFrame) -> DataFrame:
    """One row per run of months in which a generator keeps its status, technology and capacity.

    The rows of a month's fleet are those with ``valid_from <= month <= valid_to``.
    """
    latest_month = snapshots.select(F.max("period")).scalar()
    state = ["status", "technology", "capacity_mw"]
    current = latest_per_key(snapshots, SNAPSHOT_KEY, "fetched_at", {
        "status": "status", "technology": "technology", "capacity_mw": to_number(capacity_text())})
    spells = unchanged_spells(current, GENERATOR, state)
    return spells.select(*GENERATOR, "valid_from", "valid_to", "months", *state,
                         (F.col("valid_to") == latest_month).alias("ongoing"))


def generator_history(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Every generator's history as spells of unchanged status, technology and capacity, written as a table."""
    history = generator_history_of(read_table(spark, data_dir, "generator_snapshots"))
    return spark.read.parquet(write_table(history, table_path or work_path(spark, "generator_history")))


def state_fleet_age_of(snapshots: DataFrame) -> DataFrame:
    """Capacity-weighted mean age in years per state, December year and source.

    Only operating generators with a known technology and first month count.  The mean is null
    where the group has no capacity.
    """
    current = latest_per_key(snapshots.where(is_december()), SNAPSHOT_KEY, "fetched_at", {
        "stateid": "stateid", "status": "status", "source": map_values("technology", TECHNOLOGY_SOURCES),
        "mw": to_number(capacity_text(), 0.0), "since": month_number("operating_year_month")})
    aged = current.withColumn("months", month_number("period") - F.col("since")).where(
        (F.col("status") == OPERATING) & F.col("source").isNotNull() & (F.col("months") >= 0))
    mw = F.sum("mw")
    return aged.groupBy("stateid", year_prefix("period").alias("year"), "source").agg(
        F.count("*").alias("generators"), mw.alias("mw"),
        F.when(mw != 0, F.sum(F.col("months") / 12 * F.col("mw")) / mw).alias("mean_age"))


def state_fleet_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity-weighted mean age of the operating generators per state, December year and source."""
    return state_fleet_age_of(read_table(spark, data_dir, "generator_snapshots"))


def plant_record_mismatches_of(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Runs of months in which a plant's inventory and its generation records contradict each other.

    'silent': a generator operates but the plant reports nothing.  'unexpected': the plant produces
    but no generator operates or stands by.  Only months that both tables reach are compared.
    """
    spans = [t.select(F.min("period").alias("low"), F.max("period").alias("high")) for t in (records, snapshots)]
    both = spans[0].unionByName(spans[1])
    low, high = both.select(F.max("low")).scalar(), both.select(F.min("high")).scalar()
    shared = F.col("period").between(low, high)
    current = latest_per_key(records.where(shared), RECORD_KEY, "fetched_at", {"mwh": to_number("generation")})
    reported = current.groupBy("plant_id", "period").agg(
        F.sum(F.when(F.col("fueltypeid") != PUBLISHED_TOTAL_CODE, F.col("mwh"))).alias("mwh"),
        F.lit(True).alias("reports"))
    status = latest_per_key(snapshots.where(shared), SNAPSHOT_KEY, "fetched_at", ["status"])
    fleet = status.groupBy("plant_id", "period").agg(
        F.max(F.col("status") == OPERATING).alias("runs"),
        F.max(F.col("status").isin(OPERATING, STANDBY)).alias("could_run"))
    kind = (F.when(F.col("runs") & F.col("reports").isNull(), "silent")
             .when((F.col("mwh") > 0) & ~F.coalesce("could_run", F.lit(False)), "unexpected"))
    months = fleet.join(reported, ["plant_id", "period"], "full").select(
        "plant_id", kind.alias("kind"), "period", "mwh").where("kind is not null")
    return number_spells(months, ["plant_id", "kind"]).groupBy("plant_id", "kind", "spell").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.count("*").alias("months"), F.sum("mwh").alias("mwh")).drop("spell")


def plant_record_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which plants run without reporting, or produce without a running generator."""
    return plant_record_mismatches_of(read_table(spark, data_dir, "generation_records"),
                                      read_table(spark, data_dir, "generator_snapshots"))
