"""Plant-level reports that join landed records with the plant registry.

Records are first reduced to the grain the report needs (per plant, year and
source, say), and only then joined to the registry.  A plant holding a large
part of all records therefore contributes a handful of rows to the join, and
Spark (with adaptive execution) picks a broadcast or a sort-merge join from
the measured sizes rather than from a fixed assumption about the registry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import to_number
from gridlens.functions.text import days_in_month, year_prefix
from gridlens.operators.categories import complete_categories
from gridlens.operators.landing import latest_per_key
from gridlens.operators.mix import share_of_total, top_k
from gridlens.operators.reshape import pivot_sum
from gridlens.plans.capacity import SNAPSHOT_KEY, capacity_text, current_capacity
from gridlens.plans.generation import PUBLISHED_TOTAL_CODE, RECORD_KEY, mapped_generation
from gridlens.sources.tables import read_table
from gridlens.vocab import CAPACITY_SOURCES, GENERATION_SOURCES, OTHER_SOURCE

HOURS_PER_DAY = 24


def _plants(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "plants")


def authority_capacity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end capacity shares of eleven sources per balancing authority.

    A null authority is its own group.  Each authority gets the sources that
    occur for it in some year; years whose total is not above 0 are dropped.
    """
    current = current_capacity(read_table(spark, data_dir, "generator_snapshots"), True)
    per_plant = (current.where(F.col("source") != OTHER_SOURCE)
                        .groupBy("plant_id", "year", "source").agg(F.sum("mw").alias("mw")))
    # Per plant first: the registry join then sees a few rows per plant and year.
    registry = _plants(spark, data_dir).select("plant_id", "balancing_authority")
    totals = (per_plant.join(registry, "plant_id")
                       .groupBy("balancing_authority", "year", "source")
                       .agg(F.sum("mw").alias("value")))
    complete = complete_categories(totals, ["balancing_authority"], "year", "source", "value",
                                   CAPACITY_SOURCES, "present")
    total = F.sum("value").over(Window.partitionBy("balancing_authority", "year"))
    positive = complete.withColumn("_total", total).where(F.col("_total") > 0)
    return positive.select("balancing_authority", "year", "source",
                           (F.col("value") / F.col("_total")).alias("share"))


def authority_generation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly generation and shares of nine sources per balancing authority.

    Records of plants missing from the registry are left out; a null authority
    is its own group.  Per authority, a source absent from all its years is 0
    and one absent in only some is null there; the share is over the year's
    non-null total, null if that is 0.  Records are summed per plant, year and
    source before the registry join.
    """
    values = mapped_generation(read_table(spark, data_dir, "generation_records"))
    per_plant = values.groupBy("plant_id", "year", "source").agg(F.sum("value").alias("value"))
    registry = _plants(spark, data_dir).select("plant_id", "balancing_authority")
    totals = (per_plant.join(registry, "plant_id")
                       .groupBy("balancing_authority", "year", "source")
                       .agg(F.sum("value").alias("value")))
    complete = complete_categories(totals, ["balancing_authority"], "year", "source", "value",
                                   GENERATION_SOURCES, "absent")
    shares = share_of_total(complete, ["balancing_authority", "year"], "value")
    return shares.select("balancing_authority", "year", "source", "value", "share")


def operator_generation_top10(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Per year, the ``k`` operators with the most net generation (ties by name)."""
    values = mapped_generation(read_table(spark, data_dir, "generation_records"))
    per_plant = values.groupBy("plant_id", "year").agg(F.sum("value").alias("value"))
    registry = (_plants(spark, data_dir).where(F.col("operator_name").isNotNull())
                .select("plant_id", "operator_name"))
    per_operator = (per_plant.join(registry, "plant_id")
                             .groupBy("year", "operator_name")
                             .agg(F.sum("value").alias("generation")))
    ranked = top_k(per_operator, ["year"],
                   [F.col("generation").desc(), F.col("operator_name").asc()], k,
                   bucket_by=["operator_name"])
    return ranked.select("year", F.col("rank").cast("int"), "operator_name", "generation")


def _plant_ids(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    generation = read_table(spark, data_dir, "generation_records").select("plant_id").distinct()
    inventory = read_table(spark, data_dir, "generator_snapshots").select("plant_id").distinct()
    return generation, inventory


def plants_without_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry plants that appear in neither generation nor inventory records."""
    generation, inventory = _plant_ids(spark, data_dir)
    seen = generation.unionByName(inventory)
    missing = _plants(spark, data_dir).join(seen, "plant_id", "left_anti")
    return missing.select("plant_id", "plant_name", "state", "primary_kind", "first_operating_year",
                          F.lit(False).alias("in_generation"), F.lit(False).alias("in_inventory"))


def orphan_plant_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose plant is missing from the registry, counted per table and plant."""
    registry = _plants(spark, data_dir).select("plant_id")
    frames = []
    for table in ("generation_records", "generator_snapshots"):
        per_plant = read_table(spark, data_dir, table).groupBy("plant_id").agg(
            F.count(F.lit(1)).alias("records"),
            F.min("period").alias("first_period"),
            F.max("period").alias("last_period"))
        frames.append(per_plant.join(registry, "plant_id", "left_anti")
                               .select(F.lit(table).alias("table_name"), "plant_id", "records",
                                       "first_period", "last_period"))
    return frames[0].unionByName(frames[1])


def generation_by_plant_kind(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly generation by registered plant kind and by fuel source, with the number of plants."""
    values = mapped_generation(read_table(spark, data_dir, "generation_records"))
    per_plant = values.groupBy("plant_id", "year", "source").agg(F.sum("value").alias("value"))
    registry = _plants(spark, data_dir).select("plant_id", "primary_kind")
    return (per_plant.join(registry, "plant_id")
                     .groupBy("primary_kind", "year", "source")
                     .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("plants")))


def plant_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly capacity factor of every plant: generation over installed capacity x hours.

    Capacity hours add each month's total plant capacity times the days of that
    month times 24, over the months the plant has inventory records.
    """
    records = read_table(spark, data_dir, "generation_records").where(
        F.col("fueltypeid") != PUBLISHED_TOTAL_CODE)
    current_gen = latest_per_key(records, RECORD_KEY, "fetched_at", {"mwh": to_number("generation")})
    generation = current_gen.groupBy("plant_id", year_prefix("period").alias("year")).agg(
        F.sum("mwh").alias("generation_mwh"))
    snapshots = read_table(spark, data_dir, "generator_snapshots")
    current_cap = latest_per_key(snapshots, SNAPSHOT_KEY, "fetched_at",
                                 {"mw": to_number(capacity_text(), 0.0)})
    monthly = current_cap.groupBy("plant_id", "period").agg(F.sum("mw").alias("mw"))
    capacity = monthly.groupBy("plant_id", year_prefix("period").alias("year")).agg(
        F.sum(F.col("mw") * days_in_month("period") * F.lit(HOURS_PER_DAY)).alias("capacity_mwh"))
    joined = generation.join(capacity, ["plant_id", "year"])
    factor = F.when(F.col("capacity_mwh") != 0, F.col("generation_mwh") / F.col("capacity_mwh"))
    return joined.select("plant_id", "year", "generation_mwh", "capacity_mwh", factor.alias("factor"))


def state_capacity_factor_of(records: DataFrame, snapshots: DataFrame) -> DataFrame:
    """(state, year, source, generation_mwh, capacity_mwh, factor) for sources with both sides.

    Generation is the current mapped records summed per state, year and source;
    capacity hours add each generator's current monthly rating times the days of
    that month times 24, over the months with inventory records.  Both sides are
    aggregated to a few rows per state and year before they are joined.
    """
    generation = (mapped_generation(records, ["location"])
                  .groupBy(F.col("location").alias("state"), "year", "source")
                  .agg(F.sum("value").alias("generation_mwh")))
    inventory = current_capacity(snapshots, december_only=False, keys=["stateid"])
    capacity = inventory.groupBy(F.col("stateid").alias("state"), "year", "source").agg(
        F.sum(F.col("mw") * days_in_month("period") * F.lit(HOURS_PER_DAY)).alias("capacity_mwh"))
    joined = generation.join(capacity, ["state", "year", "source"])
    factor = F.when(F.col("capacity_mwh") != 0, F.col("generation_mwh") / F.col("capacity_mwh"))
    return joined.select("state", "year", "source", "generation_mwh", "capacity_mwh", factor.alias("factor"))


def state_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly implied capacity factor per state and source, current generation over inventory capacity hours."""
    return state_capacity_factor_of(read_table(spark, data_dir, "generation_records"),
                                    read_table(spark, data_dir, "generator_snapshots"))


def plant_capacity_factor_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants whose yearly capacity factor is above 1 or below 0, as misreported units make it."""
    return plant_capacity_factor(spark, data_dir).where((F.col("factor") > 1) | (F.col("factor") < 0))


def operator_portfolios_of(records: DataFrame, plants: DataFrame) -> DataFrame:
    """One row per operator and year with a column per source, the number of plants and the total.

    A source that an operator lacks in a year is null; one that nobody has is 0 everywhere.
    Each plant's year becomes one wide row before the registry is joined.
    """
    columns = {source: source.lower().replace("/", "_") for source in GENERATION_SOURCES}
    per_plant = pivot_sum(mapped_generation(records), ["plant_id", "year"], "source", "value", columns)
    owned = plants.where(F.col("operator_name").isNotNull()).select("plant_id", "operator_name")
    names = list(columns.values())
    sums = per_plant.join(owned, "plant_id").groupBy("operator_name", "year").agg(
        F.count("*").alias("plants"), *(F.sum(c).alias(c) for c in names))
    anywhere = sums.select(F.struct(*((F.count(c) > 0).alias(c) for c in names))).scalar()
    filled = [F.coalesce(F.col(c), F.when(~anywhere[c], F.lit(0.0))).alias(c) for c in names]
    total = sum((F.coalesce(c, F.lit(0.0)) for c in names), F.lit(0.0))
    return sums.select("operator_name", "year", "plants", *filled, total.alias("total"))


def operator_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every operator's yearly generation portfolio as a wide table, one column per source."""
    return operator_portfolios_of(read_table(spark, data_dir, "generation_records"), _plants(spark, data_dir))
