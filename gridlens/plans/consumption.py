"""Energy consumption: national monthly series from landed API pages, international annual records.

National series land as paged JSON responses (total-energy route); the
counted pages are chosen per request and their records unnested (see
:mod:`gridlens.sources.api_pages`).  International records are a table; the
product ids to use are resolved from the latest landed product catalog by
name, first match wins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import is_number, to_number
from gridlens.functions.text import classify_keywords, map_values, year_prefix
from gridlens.operators.categories import first_match
from gridlens.operators.quality import check_status
from gridlens.operators.reshape import pivot_unique, unique_rows
from gridlens.plans.landed import fuel_prices
from gridlens.sources.api_pages import (
    facet_catalog,
    latest_facet_catalog,
    page_records,
    rejected_responses,
)
from gridlens.sources.tables import read_table
from gridlens.vocab import (
    FAMILY_KEYWORDS,
    NATIONAL_FOSSIL_MSN,
    PRODUCT_TARGETS,
    TBTU_PER_QUAD,
    TOTAL_ENERGY_TARGET,
    WORLD_FOSSIL_PRODUCTS,
)

PRODUCTION_ACTIVITY = "1"
CONSUMPTION_ACTIVITY = "2"
WORLD_REGION = "WORL"
QUAD_UNIT = "QBTU"
MONTHLY_FROM = "1973-01"
COMPARE_FROM_YEAR = 1980
COMPARE_TO_YEAR = 2024


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumption_records")


# ---------------------------------------------------------------- landed pages


def parse_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of the counted total-energy pages: one row per element of response.data."""
    return page_records(_responses(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product facets of every successful catalog response, with their array positions."""
    return facet_catalog(_responses(spark, data_dir))


def resolve_product_ids_of(responses: DataFrame, targets: Sequence[str] = PRODUCT_TARGETS) -> DataFrame:
    """(target, id, name, position): per target, the first facet of the latest catalog containing it."""
    return first_match(latest_facet_catalog(responses), targets)


def resolve_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids of coal, natural gas and petroleum products, found by name."""
    return resolve_product_ids_of(_responses(spark, data_dir))


def monthly_fossil_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly national coal, gas and oil consumption (trillion Btu), one row per month.

    A period not in 'YYYY-MM' form, or a series landing twice for one month, is an error.
    """
    records = page_records(_responses(spark, data_dir))
    kept = records.where(F.col("msn").isin(list(NATIONAL_FOSSIL_MSN)) &
                         (F.col("period") >= MONTHLY_FROM))
    month = F.when(F.col("period").rlike(r"^[0-9]{4}-[0-9]{2}\z"),
                   F.try_to_date("period", "yyyy-MM"))
    month = F.coalesce(month, F.raise_error(F.concat(F.lit("bad period: "), F.col("period"))).cast("date"))
    rows = kept.select(month.alias("period"), "msn", to_number("value").alias("value"))
    return pivot_unique(rows, ["period"], "msn", "value",
                        {"CLTCBUS": "coal", "NNTCBUS": "gas", "PMTCBUS": "oil"}, "series month")


def annual_series(records: DataFrame, msns: Sequence[str] | None = None,
                  from_period: str | None = None) -> DataFrame:
    """(msn, year, value, months): yearly sums of the monthly numbers on one complete year axis.

    Every year from the smallest to the greatest among the records appears for
    every series; a year without numbers is 0.  ``months`` counts the year's
    records (0 for a filled gap), so a check against the detail needs no second pass.
    """
    rows = records
    if msns is not None:
        rows = rows.where(F.col("msn").isin(list(msns)))
    if from_period is not None:
        rows = rows.where(F.col("period") >= from_period)
    yearly = rows.groupBy("msn", year_prefix("period").alias("year")).agg(
        F.sum(to_number("value")).alias("value"), F.count(F.lit(1)).alias("months"))
    # The yearly table is small (series x years).  Each series' first row also
    # carries the whole year axis as empty cells; summing per cell fills the gaps,
    # so the records are aggregated once and never re-read.
    marked = yearly.select(
        "msn", "year", "value", "months",
        F.min("year").over(Window.partitionBy()).alias("_lo"),
        F.max("year").over(Window.partitionBy()).alias("_hi"),
        (F.row_number().over(Window.partitionBy("msn").orderBy("year")) == 1).alias("_first"))
    own = F.array(F.struct(F.col("year").alias("y"), F.col("value").alias("v"),
                           F.col("months").alias("n")))
    gaps = F.when(F.col("_first"), F.transform(F.sequence("_lo", "_hi"), lambda y: F.struct(
        y.alias("y"), F.lit(None).cast("double").alias("v"), F.lit(0).cast("long").alias("n")))
    ).otherwise(F.array().cast("array<struct<y:int,v:double,n:bigint>>"))
    cells = marked.select("msn", F.explode(F.concat(own, gaps)).alias("c"))
    filled = cells.groupBy("msn", F.col("c.y").alias("year")).agg(
        F.sum("c.v").alias("value"), F.sum("c.n").alias("months"))
    return filled.select("msn", F.col("year").cast("int").alias("year"),
                         F.coalesce("value", F.lit(0.0)).alias("value"),
                         F.col("months").cast("long").alias("months"))


def annual_energy_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual totals (trillion Btu) of every national monthly series, gaps as zero."""
    records = page_records(_responses(spark, data_dir))
    return annual_series(records).select("msn", "year", F.col("value").alias("tbtu"))


def national_fossil_annual(records: DataFrame, to_year: int = COMPARE_TO_YEAR) -> DataFrame:
    """(msn, year, quad_btu): coal, gas and oil yearly sums from 1980-01, in quadrillion Btu."""
    annual = annual_series(records, list(NATIONAL_FOSSIL_MSN), f"{COMPARE_FROM_YEAR}-01")
    return annual.where(F.col("year") <= to_year).select(
        "msn", "year", (F.col("value") / F.lit(TBTU_PER_QUAD)).alias("quad_btu"), "months")


def consumption_rollup_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national annual roll-up against its monthly detail for every year and series.

    The detail is the year's sum of monthly numbers, null when the year has no monthly record.
    """
    records = page_records(_responses(spark, data_dir))
    return rollup_check_of(national_fossil_annual(records), records)


def rollup_check_of(annual: DataFrame, records: DataFrame) -> DataFrame:
    """Compare a roll-up (msn, year, quad_btu) with sums made from the monthly records themselves."""
    year = F.substring("period", 1, 4).cast("int")
    detail = records.groupBy("msn", year.alias("year")).agg(
        (F.coalesce(F.sum(to_number("value")), F.lit(0.0)) / F.lit(TBTU_PER_QUAD)).alias("detail"))
    checked = annual.withColumnRenamed("quad_btu", "rollup").join(detail, ["msn", "year"], "left")
    diff = F.col("rollup") - F.col("detail")
    return checked.select("msn", "year", "rollup", "detail", diff.alias("diff"),
                          check_status(diff, F.col("detail").isNull()).alias("status"))


# ---------------------------------------------------------------- international records


def _resolved_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption records in quadrillion Btu of the products resolved from the catalog.

    The resolved ids are at most one per target, so broadcasting them is safe.
    """
    ids = resolve_product_ids_of(_responses(spark, data_dir)).select(F.col("id").alias("productId"))
    records = _records(spark, data_dir).where(
        (F.col("activityId") == CONSUMPTION_ACTIVITY) & (F.col("unit") == QUAD_UNIT))
    return records.join(F.broadcast(ids.distinct()), "productId", "left_semi")


def fuel_family(product: str = "productName"):
    return classify_keywords(product, FAMILY_KEYWORDS, "Other")


def world_fossil_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual world consumption of the resolved coal, gas and oil products (quadrillion Btu)."""
    world = _resolved_records(spark, data_dir).where(F.col("countryRegionId") == WORLD_REGION)
    rows = world.select(F.col("period").cast("int").alias("year"),
                        F.col("productName").alias("product"),
                        to_number("value").alias("quad_btu"))
    unique = unique_rows(rows, ["year", "product"], ["quad_btu"], "year and product")
    return unique.select("year", "product", fuel_family("product").alias("family"), "quad_btu")


def fossil_family_consumption_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual coal, gas and oil consumption per area and fuel family (quadrillion Btu)."""
    records = _resolved_records(spark, data_dir)
    return records.groupBy(
        F.col("countryRegionId").alias("country_region_id"),
        F.col("period").cast("int").alias("year"),
        fuel_family().alias("family"),
    ).agg(F.sum(to_number("value")).alias("quad_btu"))


FAMILIES = ["Coal", "Gas", "Oil", "Other"]


def fossil_consumption_share_of(responses: DataFrame, records: DataFrame) -> DataFrame:
    """(country_region_id, year, family, quad_btu, total_quad_btu, share) per area and year.

    The fossil products are resolved from the catalog as for the per-area family
    totals, and the total from the first facet containing 'Total energy'.  One
    aggregate per area and year carries every family's sum and the total, so the
    records are read once; the resolved ids (at most four rows) are broadcast.
    share is null when the total is missing or 0.
    """
    targets = [*PRODUCT_TARGETS, TOTAL_ENERGY_TARGET]
    resolved = resolve_product_ids_of(responses, targets)
    is_total = F.col("target") == TOTAL_ENERGY_TARGET
    ids = resolved.groupBy(F.col("id").alias("productId")).agg(
        F.max(~is_total).alias("_fossil"), F.max(is_total).alias("_total"))
    picked = (records.where((F.col("activityId") == CONSUMPTION_ACTIVITY) & (F.col("unit") == QUAD_UNIT))
                     .join(F.broadcast(ids), "productId"))
    number = to_number("value")
    family = F.when(F.col("_fossil"), fuel_family())
    sums = []
    for i, name in enumerate(FAMILIES):
        mine = family == F.lit(name)
        sums += [F.sum(F.when(mine, number)).alias(f"_q{i}"), F.max(mine).alias(f"_p{i}")]
    per_year = picked.groupBy(
        F.col("countryRegionId").alias("country_region_id"), F.col("period").cast("int").alias("year"),
    ).agg(*sums, F.sum(F.when(F.col("_total"), number)).alias("total_quad_btu"))
    cells = [F.struct(F.lit(name).alias("family"), F.col(f"_q{i}").alias("quad_btu"),
                      F.col(f"_p{i}").alias("_present"))
             for i, name in enumerate(FAMILIES)]
    long = (per_year.select("country_region_id", "year", "total_quad_btu",
                            F.explode(F.array(*cells)).alias("_c"))
                    .select("country_region_id", "year", "total_quad_btu", "_c.*")
                    .where(F.col("_present")))
    share = F.when(F.col("total_quad_btu") != 0, F.col("quad_btu") / F.col("total_quad_btu"))
    return long.select("country_region_id", "year", "family", "quad_btu", "total_quad_btu",
                       share.alias("share"))


def area_fossil_consumption_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and year, the share of coal, gas and oil in the area's total energy consumption."""
    return fossil_consumption_share_of(_responses(spark, data_dir), _records(spark, data_dir))


def world_vs_national_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """World and national coal, gas and oil consumption side by side, 1980 to 2024."""
    world = (_records(spark, data_dir)
             .where((F.col("activityId") == CONSUMPTION_ACTIVITY) &
                    (F.col("countryRegionId") == WORLD_REGION) & (F.col("unit") == QUAD_UNIT) &
                    F.col("productName").isin(list(WORLD_FOSSIL_PRODUCTS)))
             .select(F.col("period").cast("int").alias("year"),
                     map_values("productName", WORLD_FOSSIL_PRODUCTS).alias("fuel"),
                     to_number("value").alias("world"))
             .where(F.col("year").between(COMPARE_FROM_YEAR, COMPARE_TO_YEAR)))
    national = national_fossil_annual(page_records(_responses(spark, data_dir))).select(
        "year", map_values("msn", NATIONAL_FOSSIL_MSN).alias("fuel"),
        F.col("quad_btu").alias("national"))
    return world.join(national, ["year", "fuel"], "full").select("year", "fuel", "world", "national")


def product_unit_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products, activities and units arrived, with counts, areas, year span and missing values."""
    records = _records(spark, data_dir)
    missing = F.col("value").isNull() | ~is_number("value")
    return records.groupBy(
        F.col("productId").alias("product_id"), F.col("productName").alias("product_name"),
        F.col("activityId").alias("activity_id"), "unit",
    ).agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("countryRegionId").alias("areas"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.count_if(missing).alias("missing"),
    )


def rejected_api_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed total-energy responses that add no records, with the reason (errors, retries, no envelope)."""
    return rejected_responses(_responses(spark, data_dir))


def fossil_fuel_cost_of(consumption: DataFrame, prices: DataFrame) -> DataFrame:
    """Million dollars per month for gas and oil: trillion Btu used times dollars per million Btu.

    Only months in both tables have a row; a cost is null if either of its factors is.
    """
    both = consumption.join(prices, "period").select(
        "period", (F.col("gas") * F.col("gas_us")).alias("gas_cost"), (F.col("oil") * F.col("oil_mmbtu")).alias("oil_cost"))
    return both.withColumn("total_cost", F.col("gas_cost") + F.col("oil_cost"))


def fossil_fuel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the nation's monthly gas and oil consumption cost at market prices."""
    return fossil_fuel_cost_of(monthly_fossil_consumption(spark, data_dir), fuel_prices(spark, data_dir))


TOO_SMALL = "(s)"  # stands for a figure too small to show
PRIMARY_PRODUCTS = ["Coal", "Dry natural gas", "Petroleum and other liquids", "Nuclear", "Renewables and other"]


def energy_self_sufficiency_of(records: DataFrame) -> DataFrame:
    """Production, consumption, net imports and production over consumption per area, year and product.

    An area's total production is the sum of its five primary products where it isn't published;
    figures too small to show are then 0, and one that is missing leaves the total unknown.
    """
    produced = F.col("activityId") == PRODUCTION_ACTIVITY
    rows = records.where((F.col("unit") == QUAD_UNIT) & F.col("activityId").isin(PRODUCTION_ACTIVITY, CONSUMPTION_ACTIVITY))
    figures = rows.groupBy(
        F.col("countryRegionId").alias("country_region_id"), F.col("period").cast("int").alias("year"),
        F.col("productName").alias("product")).agg(
        F.sum(F.when(produced, to_number("value"))).alias("production"),
        F.sum(F.when(~produced, to_number("value"))).alias("consumption"),
        F.bool_and(F.when(produced, F.col("value").eqNullSafe(TOO_SMALL))).alias("small"))
    primary = F.when(F.col("product").isin(PRIMARY_PRODUCTS),
                     F.coalesce("production", F.when(F.col("small"), F.lit(0.0))))
    area_year = Window.partitionBy("country_region_id", "year")
    summed = F.when(F.count(primary).over(area_year) == len(PRIMARY_PRODUCTS), F.sum(primary).over(area_year))
    production = F.when(F.col("product") == TOTAL_ENERGY_TARGET, F.coalesce("production", summed)).otherwise(F.col("production"))
    return figures.withColumn("production", production).select(
        "country_region_id", "year", "product", "production", "consumption",
        (F.col("consumption") - F.col("production")).alias("net_imports"),
        F.when(F.col("consumption") != 0, F.col("production") / F.col("consumption")).alias("self_sufficiency"))


def energy_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of its energy each area produces itself, per year and product and in total."""
    return energy_self_sufficiency_of(_records(spark, data_dir))
