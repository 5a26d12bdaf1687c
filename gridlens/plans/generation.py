"""Generation reports from landed plant-fuel monthly records.

Landed records repeat and are revised; the current record of a plant, fuel
code and month is its latest landing.  Fuel codes map to nine sources; the
code filter runs before the de-duplication (the code is part of the key), so
Parquet skips unmapped codes at the scan.  Everything after the first
aggregate works on a few rows per year and source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import to_number
from gridlens.functions.text import map_values, month_start, year_prefix
from gridlens.operators.categories import complete_categories
from gridlens.operators.landing import latest_per_key
from gridlens.operators.mix import ordinal_of, rank_rows, share_of_total, stack_bands, top_k
from gridlens.operators.quality import check_status
from gridlens.session import work_path
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import read_table
from gridlens.vocab import FUEL_CODE_SOURCES, GENERATION_SOURCES

RECORD_KEY = ["plant_id", "fueltypeid", "period"]
PUBLISHED_TOTAL_CODE = "ALL"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generation_records")


def mapped_generation(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Current records of mapped fuel codes: (keys..., plant_id, period, year, source, value).

    value is the generation if it is a number, else 0.
    """
    mapped = records.where(F.col("fueltypeid").isin(list(FUEL_CODE_SOURCES)))
    columns = {"value": to_number("generation", 0.0), **{k: F.col(k) for k in keys}}
    current = latest_per_key(mapped, RECORD_KEY, "fetched_at", columns)
    return current.select(
        *keys, "plant_id", "period",
        year_prefix("period").alias("year"),
        map_values("fueltypeid", FUEL_CODE_SOURCES).alias("source"),
        "value",
    )


def yearly_generation(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum per (keys, year, source) with every source per year.

    A source absent from all of a group's years is 0; absent in only some, null there.
    """
    values = mapped_generation(records, keys)
    totals = values.groupBy(*keys, "year", "source").agg(F.sum("value").alias("value"))
    return complete_categories(totals, keys, "year", "source", "value", GENERATION_SOURCES, "absent")


def generation_shares_of(records: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """(keys..., year, source, value, share): share of the year's non-null total, null if it is 0."""
    yearly = yearly_generation(records, keys)
    return share_of_total(yearly, [*keys, "year"], "value").select(
        *keys, "year", "source", "value", "share")


def generation_bands_of(shares: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Stacked-area edges of the shares in stack order (Coal at the bottom)."""
    banded = stack_bands(shares, [*keys, "year"], ordinal_of("source", GENERATION_SOURCES), "share")
    return banded.select(*keys, "year", "source", "share", "lower", "upper")


def latest_year_rank_of(shares: DataFrame, value: str = "share") -> DataFrame:
    """Rows of the greatest year, ranked by ``value`` descending (nulls last), ties by source."""
    latest = shares.withColumn("_max_year", F.max("year").over(Window.partitionBy()))
    top = latest.where(F.col("year") == F.col("_max_year"))
    ranked = rank_rows(top, [], [F.col(value).desc_nulls_last(), F.col("source").asc()])
    return ranked.select("year", "source", value, F.col("rank").cast("int").alias("rank"))


# ---------------------------------------------------------------- jobs


def generation_shares(spark: SparkSession, data_dir: str, table_path: str | None = None
                      ) -> DataFrame:
    """Yearly national net generation and share of each of nine sources, written as a table.

    The result goes to ``table_path`` (default: a new folder under the shared
    checkpoint folder) and is returned as read back from it.
    """
    path = write_table(generation_shares_of(_records(spark, data_dir)),
                       table_path or work_path(spark, "generation_shares"))
    return spark.read.parquet(path)


def generation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly national net generation per source in MWh, without shares."""
    return yearly_generation(_records(spark, data_dir)).select("year", "source", "value")


def state_generation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share report for every state at once, keyed by location."""
    return generation_shares_of(_records(spark, data_dir), ["location"])


def generation_share_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-area bands of the national generation shares."""
    return generation_bands_of(generation_shares_of(_records(spark, data_dir)))


def generation_latest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine sources ranked by national share in the latest (possibly partial) year."""
    return latest_year_rank_of(generation_shares_of(_records(spark, data_dir)))


_LEVELS = {0: "location_source", 1: "location", 4: "source", 5: "total"}


def generation_rollup_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals at four levels in one pass: state and source, state, source, nation; per year.

    The current records are first summed per (location, year, source); the grouping
    sets then expand only that small result.
    """
    values = mapped_generation(_records(spark, data_dir), ["location"])
    base = values.groupBy("location", "year", "source").agg(F.sum("value").alias("value"))
    sets = [["location", "year", "source"], ["location", "year"], ["year", "source"], ["year"]]
    rolled = base.groupingSets(sets, "location", "year", "source").agg(
        F.sum("value").alias("value"), F.grouping_id().alias("_g"))
    level = F.create_map(*[x for k, v in _LEVELS.items() for x in (F.lit(k), F.lit(v))])
    return rolled.select(F.element_at(level, F.col("_g").cast("int")).alias("level"),
                         "location", "year", "source", "value")


def unmapped_fuel_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuel codes the generation reports drop, with their current records, plants and generation."""
    records = _records(spark, data_dir)
    other = records.where(~F.col("fueltypeid").isin(list(FUEL_CODE_SOURCES)))
    current = latest_per_key(other, RECORD_KEY, "fetched_at", {"number": to_number("generation")})
    return current.groupBy("fueltypeid").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("plant_id").alias("plants"),
        F.coalesce(F.sum("number"), F.lit(0.0)).alias("generation"),
    )


def plant_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plant's published all-fuel total per month against the sum of its fuel records."""
    records = _records(spark, data_dir)
    current = latest_per_key(records, RECORD_KEY, "fetched_at", {"number": to_number("generation")})
    is_total = F.col("fueltypeid") == PUBLISHED_TOTAL_CODE
    per_month = current.groupBy("plant_id", "period").agg(
        F.max(is_total).alias("_has_total"),
        F.max(F.when(is_total, F.col("number"))).alias("published"),
        F.coalesce(F.sum(F.when(~is_total, F.col("number"))), F.lit(0.0)).alias("detail"),
    ).where("_has_total")
    diff = F.col("published") - F.col("detail")
    return per_month.select(
        "plant_id", "period", "published", "detail", diff.alias("diff"),
        check_status(diff, F.col("published").isNull()).alias("status"))


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures landed more than once at different times: first and last landing and their text."""
    records = _records(spark, data_dir)
    landings = records.groupBy(*RECORD_KEY, "fetched_at").agg(
        F.any_value("generation").alias("generation"))
    per_key = landings.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("landings"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.min_by("generation", "fetched_at").alias("first_generation"),
        F.max_by("generation", "fetched_at").alias("last_generation"),
    )
    return per_key.where(F.col("landings") >= 2).select(
        "plant_id", "fueltypeid", "period", "landings", "first_fetched_at", "last_fetched_at",
        "first_generation", "last_generation")


LATE_AFTER_DAYS = 120
_MICROS_PER_DAY = 86_400_000_000


def late_landing_report(spark: SparkSession, data_dir: str,
                        late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per month: records, those landing more than ``late_after_days`` after the month closed, and the largest delay."""
    records = _records(spark, data_dir)
    closes = F.add_months(month_start("period"), 1)
    delay = F.unix_micros("fetched_at") - F.unix_date(closes).cast("long") * F.lit(_MICROS_PER_DAY)
    per_month = records.select("period", delay.alias("delay")).groupBy("period").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > F.lit(late_after_days * _MICROS_PER_DAY)).alias("late_records"),
        F.max(F.floor(F.col("delay") / F.lit(float(_MICROS_PER_DAY)))).alias("max_delay_days"),
    )
    return per_month.select(
        "period", "records", "late_records",
        (F.col("late_records") / F.col("records")).alias("late_share"),
        F.col("max_delay_days").cast("long").alias("max_delay_days"))


def plant_reporting_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last month each plant reported, with its number of months and fuel codes."""
    records = _records(spark, data_dir)
    return records.groupBy("plant_id").agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("period").alias("months"),
        F.countDistinct("fueltypeid").alias("fuels"),
    )


def plant_generation_mix_of(records: DataFrame) -> DataFrame:
    """(plant_id, year, source, generation, share): each source's share of a plant's own year.

    Only sources a plant reports get rows; the share is null when the plant's
    year sums to 0.  The share window runs on the aggregate (at most nine rows
    per plant and year), so a plant with many records adds no skew there.
    """
    values = mapped_generation(records)
    totals = values.groupBy("plant_id", "year", "source").agg(F.sum("value").alias("generation"))
    shares = share_of_total(totals, ["plant_id", "year"], "generation")
    return shares.select("plant_id", "year", "source", "generation", "share")


def plant_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share of each source in every plant's own generation, to find plants switching fuels."""
    return plant_generation_mix_of(_records(spark, data_dir))


RENEWABLE_GROWTH_SOURCES = ["Wind", "Solar"]


def renewable_growth_top_of(records: DataFrame, k: int = 10) -> DataFrame:
    """(year, rank, state, generation, previous, increase): the ``k`` largest yearly increases.

    generation is a state's wind plus solar generation in a year (0 if it has
    mapped records but none of those); previous is the same state's figure for
    the calendar year before, and a state-year without one has no increase.
    The year-over-year window runs per state over its years, and the ranking
    is the two-phase ``top_k``, so neither depends on how records spread.
    """
    values = mapped_generation(records, ["location"])
    renewable = F.when(F.col("source").isin(RENEWABLE_GROWTH_SOURCES), F.col("value")).otherwise(0.0)
    yearly = values.groupBy(F.col("location").alias("state"), "year").agg(
        F.sum(renewable).alias("generation"))
    history = Window.partitionBy("state").orderBy("year")
    stepped = yearly.select("state", "year", "generation",
                            F.lag("year").over(history).alias("_prev_year"),
                            F.lag("generation").over(history).alias("previous"))
    grown = (stepped.where(F.col("_prev_year") == F.col("year") - 1)
                    .withColumn("increase", F.col("generation") - F.col("previous")))
    ranked = top_k(grown, ["year"], [F.col("increase").desc(), F.col("state").asc()], k,
                   bucket_by=["state"])
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "state", "generation",
                         "previous", "increase")


def state_renewable_growth_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the ten states whose wind plus solar generation grew most over the year before."""
    return renewable_growth_top_of(_records(spark, data_dir))


def primary_source_switches_of(records: DataFrame) -> DataFrame:
    """(plant_id, year, previous_year, previous_source, source, share): changes of a plant's main source.

    A plant's primary source in a year is the source with the largest positive
    generation (ties to the first name); a year without positive generation has
    none and is skipped.  A switch is a primary source that differs from the
    one of the plant's previous year with a primary source.  share is the new
    primary's share of the plant's year.  Both steps work on the plant mix (a
    few rows per plant and year), and the window runs per plant over its years.
    """
    mix = plant_generation_mix_of(records).where(F.col("generation") > 0)
    primary = mix.groupBy("plant_id", "year").agg(
        F.min_by(F.struct("source", "share"), F.struct(-F.col("generation"), F.col("source")))
         .alias("_p"))
    history = Window.partitionBy("plant_id").orderBy("year")
    stepped = primary.select(
        "plant_id", "year", F.col("_p.source").alias("source"), F.col("_p.share").alias("share"),
        F.lag("year").over(history).alias("previous_year"),
        F.lag("_p.source").over(history).alias("previous_source"))
    switched = stepped.where(F.col("previous_source").isNotNull() &
                             (F.col("previous_source") != F.col("source")))
    return switched.select("plant_id", "year", "previous_year", "previous_source", "source", "share")


def plant_primary_source_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plants whose largest source by generation changes from one reported year to the next."""
    return primary_source_switches_of(_records(spark, data_dir))
