"""World and country reports: generation by country and year, published capacity by area.

The country table has one row per area and year with nine measure columns, so
a country-year's shares are computed inside the row (no shuffle) and only
then turned into long rows.  Aggregates such as 'World' are published figures,
not sums of the areas; :func:`world_rollup_reconciliation` compares the two.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.operators.categories import complete_categories
from gridlens.operators.mix import ordinal_of, rank_rows, stack_bands, top_k
from gridlens.operators.reshape import unique_rows, unpivot_columns
from gridlens.session import work_path
from gridlens.sources.sinks import write_wide_csv
from gridlens.sources.tables import read_table
from gridlens.vocab import (
    CAPACITY_SERIES,
    COUNTRY_MEASURES,
    HOURS_PER_YEAR_THOUSANDS,
    SERIES_MEASURES,
    WORLD_GENERATION_STACK,
)

WORLD = "World"
GENERATION_FROM_YEAR = 1985
CAPACITY_FROM_YEAR = 2000
SOLAR = "Solar"
CAPACITY_SPELLING = {"Other Renewables": "Other renewables"}


def _country(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "country_energy")


def _capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capacity_series")


def country_share_columns(country_energy: DataFrame, from_year: int = GENERATION_FROM_YEAR
                          ) -> DataFrame:
    """Wide shares, one row per country-year from ``from_year`` with at least one measure.

    Null measures count as 0; each share is the measure over the sum of the nine
    (summed in column order), null when the sum is 0.  Columns: country, year,
    iso_code, and one column per source label.
    """
    measures = list(COUNTRY_MEASURES)
    any_value = reduce(lambda a, b: a | b, [F.col(m).isNotNull() for m in measures])
    filled = [F.coalesce(F.col(m), F.lit(0.0)) for m in measures]
    total = reduce(lambda a, b: a + b, filled)
    rows = country_energy.where(any_value & (F.col("year") >= from_year))
    return rows.select(
        "country", "year", "iso_code",
        *[F.when(total != 0, v / total).alias(COUNTRY_MEASURES[m]) for m, v in zip(measures, filled)])


def country_shares_of(country_energy: DataFrame, from_year: int = GENERATION_FROM_YEAR) -> DataFrame:
    """(country, year, source, share) for every country and aggregate at once."""
    wide = country_share_columns(country_energy, from_year)
    labels = {label: label for label in COUNTRY_MEASURES.values()}
    return unpivot_columns(wide, ["country", "year"], labels, "source", "share")


def world_generation_shares(spark: SparkSession, data_dir: str,
                            csv_path: str | None = None) -> DataFrame:
    """World generation shares of nine sources per year since 1985, also written as a wide CSV.

    The CSV (header year,Coal,Oil,...; one line per year, ascending) goes to
    ``csv_path``, or to a new folder under the shared checkpoint folder.
    """
    world = _country(spark, data_dir).where(F.col("country") == WORLD)
    wide = country_share_columns(world)
    write_wide_csv(wide, csv_path or work_path(spark, "world_generation_shares_csv"),
                   "year", list(COUNTRY_MEASURES.values()))
    labels = {label: label for label in COUNTRY_MEASURES.values()}
    return unpivot_columns(wide, ["year"], labels, "source", "share")


def world_generation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-area bands of the World generation shares since 1985."""
    shares = country_shares_of(_country(spark, data_dir).where(F.col("country") == WORLD))
    return stack_bands(shares, ["year"], ordinal_of("source", WORLD_GENERATION_STACK), "share").select(
        "year", "source", "share", "lower", "upper")


def country_generation_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation shares of nine sources per year since 1985 for every country and aggregate."""
    return country_shares_of(_country(spark, data_dir))


def world_generation_twh(spark: SparkSession, data_dir: str) -> DataFrame:
    """World generation in TWh per year since 1985 for each source above 0 in some year.

    Nulls count as 0 and years without any figure stay, as zeros.
    """
    world = _country(spark, data_dir).where(
        (F.col("country") == WORLD) & (F.col("year") >= GENERATION_FROM_YEAR))
    long = unpivot_columns(world, ["year"], COUNTRY_MEASURES, "source", "twh")
    long = long.withColumn("twh", F.coalesce("twh", F.lit(0.0)))
    peak = F.max("twh").over(Window.partitionBy("source"))
    return long.withColumn("_peak", peak).where(F.col("_peak") > 0).select("year", "source", "twh")


def first_positive_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """First year each country generated from each of nine sources (null if never)."""
    country_energy = _country(spark, data_dir)
    firsts = country_energy.groupBy("country").agg(
        *[F.min(F.when(F.col(m) > 0, F.col("year"))).alias(m) for m in COUNTRY_MEASURES])
    long = unpivot_columns(firsts, ["country"], COUNTRY_MEASURES, "source", "first_year")
    return long.select("country", "source", F.col("first_year").cast("int").alias("first_year"))


def share_change_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's share by source with its change from the previous calendar year."""
    shares = country_shares_of(_country(spark, data_dir))
    w = Window.partitionBy("country", "source").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_share = F.lag("share").over(w)
    change = F.when(prev_year == F.col("year") - 1, F.col("share") - prev_share)
    return shares.select("country", "year", "source", "share", change.alias("change"))


def country_latest_mix_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's mix in its own latest year, sources ranked by share."""
    shares = country_shares_of(_country(spark, data_dir))
    latest = shares.withColumn("_last", F.max("year").over(Window.partitionBy("country")))
    top = latest.where(F.col("year") == F.col("_last"))
    ranked = rank_rows(top, ["country"], [F.col("share").desc_nulls_last(), F.col("source").asc()])
    return ranked.select("country", "year", "source", "share", F.col("rank").cast("int"))


def top_solar_share_areas(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For each year, the ``k`` areas (not aggregates) with the largest solar share."""
    areas = _country(spark, data_dir).where(F.col("iso_code").isNotNull())
    wide = country_share_columns(areas).where(F.col(SOLAR).isNotNull())
    solar = wide.select("year", "country", F.col(SOLAR).alias("share"))
    ranked = top_k(solar, ["year"], [F.col("share").desc(), F.col("country").asc()], k,
                   bucket_by=["country"])
    return ranked.select("year", F.col("rank").cast("int"), "country", "share")


def world_rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published World row against the sum of all areas, per year and source.

    One aggregate per year reads the World row and sums the areas (rows with an
    ISO code) side by side; only years where World has a row are kept.
    """
    country_energy = _country(spark, data_dir)
    measures = list(COUNTRY_MEASURES)
    is_world = F.col("country") == WORLD
    is_area = F.col("iso_code").isNotNull()
    per_year = country_energy.groupBy("year").agg(
        F.count_if(is_world).alias("_world_rows"),
        *[F.max(F.when(is_world, F.col(m))).alias(f"p_{m}") for m in measures],
        *[F.sum(F.when(is_area, F.col(m))).alias(f"d_{m}") for m in measures])
    entries = [F.struct(F.lit(COUNTRY_MEASURES[m]).alias("source"),
                        F.col(f"p_{m}").alias("published"), F.col(f"d_{m}").alias("detail"))
               for m in measures]
    long = (per_year.where(F.col("_world_rows") > 0)
                    .select("year", F.explode(F.array(*entries)).alias("e")).select("year", "e.*"))
    diff = F.col("published") - F.col("detail")
    ok = F.col("detail").isNotNull() & (F.abs(diff) < F.lit(1e-4))
    status = (F.when(F.col("published").isNull(), F.lit("SKIPPED"))
               .when(ok, F.lit("SUCCESS")).otherwise(F.lit("FAILURE")))
    return long.select("year", "source", "published", "detail", diff.alias("diff"),
                       status.alias("status"))


# ---------------------------------------------------------------- capacity series


def published_capacity(capacity_series: DataFrame, measure: str, entity: str | None = None,
                       from_year: int = CAPACITY_FROM_YEAR, divide_by: float = 1.0) -> DataFrame:
    """(entity, year, source, value) of the ten non-aggregate series, as published.

    Aggregate series (and null flags) are dropped; a repeated (entity, date,
    series) is an error.  A series is kept for an entity if it occurs for it in
    any year; each of the entity's dates from ``from_year`` gets one row per
    kept series, null where that date lacks it.
    """
    rows = capacity_series.where(F.col("is_aggregate_series") == F.lit(False))
    if entity is not None:
        rows = rows.where(F.col("entity") == entity)
    unique = unique_rows(rows, ["entity", "date", "series"], [measure], "capacity series row")
    totals = unique.select("entity", F.col("date").alias("year"), F.col("series").alias("source"),
                           (F.col(measure) / F.lit(divide_by)).alias("value"))
    complete = complete_categories(totals, ["entity"], "year", "source", "value", CAPACITY_SERIES,
                                   "present")
    return complete.where(F.col("year") >= from_year)


def world_capacity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published World capacity shares of ten sources per year since 2000 (not renormalised)."""
    shares = published_capacity(_capacity(spark, data_dir), "capacity_share_pct", WORLD,
                                divide_by=100.0)
    return shares.select("year", "source", F.col("value").alias("share"))


def world_capacity_gw(spark: SparkSession, data_dir: str) -> DataFrame:
    """World installed capacity in GW of ten sources per year since 2000."""
    gw = published_capacity(_capacity(spark, data_dir), "capacity_gw", WORLD)
    return gw.select("year", "source", F.col("value").alias("gw"))


def area_capacity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published capacity shares per year since 2000 for every entity at once."""
    shares = published_capacity(_capacity(spark, data_dir), "capacity_share_pct", divide_by=100.0)
    return shares.select("entity", "year", "source", F.col("value").alias("share"))


def world_capacity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-area bands of the published World capacity shares (the top need not be 1)."""
    shares = world_capacity_shares(spark, data_dir)
    banded = stack_bands(shares, ["year"], ordinal_of("source", CAPACITY_SERIES), "share")
    return banded.select("year", "source", "share", "lower", "upper")


def implied_capacity_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generation in TWh over installed GW x 8.76 per area, year and source."""
    generation = unpivot_columns(_country(spark, data_dir), ["country", "year"],
                                 {m: s for s, m in SERIES_MEASURES.items()}, "source", "twh")
    capacity = (_capacity(spark, data_dir)
                .where(F.col("is_aggregate_series") == F.lit(False))
                .select(F.col("entity"), F.col("date").alias("year"),
                        F.col("series").alias("source"), F.col("capacity_gw").alias("gw")))
    joined = capacity.join(generation.withColumnRenamed("country", "entity"),
                           ["entity", "year", "source"])
    factor = F.when(F.col("gw") != 0, F.col("twh") / (F.col("gw") * F.lit(HOURS_PER_YEAR_THOUSANDS)))
    return joined.select("entity", "year", "source", "twh", "gw", factor.alias("factor"))


def generation_vs_capacity_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's share of generation beside its published share of capacity."""
    generation = country_shares_of(_country(spark, data_dir))
    spelled = F.coalesce(
        F.try_element_at(F.create_map(*[x for k, v in CAPACITY_SPELLING.items()
                                        for x in (F.lit(k), F.lit(v))]), F.col("source")),
        F.col("source"))
    gen = generation.select(F.col("country").alias("entity"), "year", spelled.alias("source"),
                            F.col("share").alias("generation_share"))
    cap = (_capacity(spark, data_dir)
           .where(F.col("is_aggregate_series") == F.lit(False))
           .select("entity", F.col("date").alias("year"), F.col("series").alias("source"),
                   (F.col("capacity_share_pct") / F.lit(100.0)).alias("capacity_share")))
    joined = gen.join(cap, ["entity", "year", "source"], "full")
    return joined.select("entity", "year", "source", "generation_share", "capacity_share")
