"""Capacity reports from the monthly generator inventory.

The inventory lands one record per generator and month; repeats, corrected
re-landings and late first months occur.  The current record of a generator
and month is its latest landing.  Year-end reports use December records only:
that filter runs at the scan, before the de-duplication, because the month is
part of the key.  Capacity is the summer rating (the column was renamed in
2015, so the newer one is used when present) as a number, else 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import to_number
from gridlens.functions.text import map_values, year_prefix
from gridlens.operators.categories import complete_categories
from gridlens.operators.landing import latest_per_key
from gridlens.operators.mix import ordinal_of, stack_bands
from gridlens.plans.generation import latest_year_rank_of
from gridlens.session import work_path
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import read_table
from gridlens.vocab import CAPACITY_SOURCES, MW_PER_GW, OTHER_SOURCE, TECHNOLOGY_SOURCES

SNAPSHOT_KEY = ["plant_id", "generator_id", "period"]
GENERATOR = ["plant_id", "generator_id"]
INVENTORY_START = "2008-01"


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "generator_snapshots")


def capacity_text() -> Column:
    """Summer capacity as landed: the newer column when not null, else the older one."""
    return F.coalesce(F.col("net_summer_capacity_mw"), F.col("net_summer_capacity"))


def technology_source(technology: Column | str = "technology") -> Column:
    """The 21 exact technology names to eleven sources; anything else (blanks, null) is Other."""
    return map_values(technology, TECHNOLOGY_SOURCES, OTHER_SOURCE)


def is_december(period: Column | str = "period") -> Column:
    return (F.col(period) if isinstance(period, str) else period).endswith("-12")


def current_capacity(snapshots: DataFrame, december_only: bool = True,
                     keys: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Current inventory records: (keys..., plant_id, generator_id, period, year, source, mw, extra...)."""
    rows = snapshots.where(is_december()) if december_only else snapshots
    columns = {"technology": F.col("technology"), "mw": to_number(capacity_text(), 0.0),
               **{c: F.col(c) for c in (*keys, *extra)}}
    current = latest_per_key(rows, SNAPSHOT_KEY, "fetched_at", columns)
    return current.select(*keys, *GENERATOR, "period", year_prefix("period").alias("year"),
                          "technology", technology_source().alias("source"), "mw", *extra)


def year_end_totals(snapshots: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum of MW per keys, December year and source, Other included (it marks the year as present)."""
    current = current_capacity(snapshots, True, keys)
    return current.groupBy(*keys, "year", "source").agg(F.sum("mw").alias("value"))


def capacity_shares_of(snapshots: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Year-end shares of eleven sources; years whose total is not above 0 are dropped."""
    totals = year_end_totals(snapshots, keys)
    complete = complete_categories(totals, keys, "year", "source", "value", CAPACITY_SOURCES, "absent")
    total = F.sum("value").over(Window.partitionBy(*keys, "year"))
    positive = complete.withColumn("_total", total).where(F.col("_total") > 0)
    return positive.select(*keys, "year", "source", "value",
                           (F.col("value") / F.col("_total")).alias("share"))


def capacity_gw_of(snapshots: DataFrame, active_only: bool = True) -> DataFrame:
    """Year-end GW per December year and source; optionally only sources above 0 in some year."""
    totals = year_end_totals(snapshots)
    complete = complete_categories(totals, [], "year", "source", "value", CAPACITY_SOURCES, "none")
    gw = complete.withColumn("gw", F.col("value") / F.lit(MW_PER_GW))
    if active_only:
        gw = (gw.withColumn("_peak", F.max("gw").over(Window.partitionBy("source")))
                .where(F.col("_peak") > 0))
    return gw.select("year", "source", "gw")


# ---------------------------------------------------------------- jobs


def capacity_shares(spark: SparkSession, data_dir: str, table_path: str | None = None
                    ) -> DataFrame:
    """Year-end national net summer capacity share of eleven sources, written as a table."""
    shares = capacity_shares_of(_snapshots(spark, data_dir)).select("year", "source", "share")
    path = write_table(shares, table_path or work_path(spark, "capacity_shares"))
    return spark.read.parquet(path)


def capacity_gw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end national net summer capacity in GW per active source."""
    return capacity_gw_of(_snapshots(spark, data_dir))


def state_capacity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end capacity shares of eleven sources for every state at once."""
    return capacity_shares_of(_snapshots(spark, data_dir), ["stateid"]).select(
        "stateid", "year", "source", "share")


def capacity_latest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eleven sources ranked by year-end capacity share in the latest December."""
    return latest_year_rank_of(capacity_shares_of(_snapshots(spark, data_dir)))


def capacity_share_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-area bands of the inventory's year-end capacity shares."""
    shares = capacity_shares_of(_snapshots(spark, data_dir))
    return stack_bands(shares, ["year"], ordinal_of("source", CAPACITY_SOURCES), "share").select(
        "year", "source", "share", "lower", "upper")


def unmapped_technologies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Technologies that fall to Other, with their current December records, generators and MW."""
    current = current_capacity(_snapshots(spark, data_dir), True)
    other = current.where(F.col("source") == OTHER_SOURCE)
    return other.groupBy("technology").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct(*GENERATOR).alias("generators"),
        F.sum("mw").alias("mw"),
    )


def _generator_edges(snapshots: DataFrame, first: bool, extra: Sequence[str] = ()) -> DataFrame:
    """Per generator, its current record in its first (or last) month, with ``extra`` columns.

    One aggregate per generator: ordering by (month, landing time) picks the
    first month and, within it, the latest landing, so no separate
    de-duplication pass is needed.
    """
    landing = F.unix_micros("fetched_at")
    payload = F.struct(F.col("period"), F.col("technology"),
                       to_number(capacity_text(), 0.0).alias("mw"), *[F.col(c) for c in extra])
    if first:
        picked = F.min_by(payload, F.struct(F.col("period"), (-landing).alias("t")))
    else:
        picked = F.max_by(payload, F.struct(F.col("period"), landing.alias("t")))
    edges = snapshots.groupBy(*GENERATOR).agg(picked.alias("_r"))
    return edges.select(*GENERATOR, "_r.period", "_r.technology", "_r.mw",
                        *[F.col(f"_r.{c}") for c in extra])


def _by_year_and_source(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return (edges.select(*keys, year_prefix("period").alias("year"),
                         technology_source().alias("source"), "mw")
                 .groupBy(*keys, "year", "source")
                 .agg(F.count(F.lit(1)).alias("generators"), F.sum("mw").alias("mw")))


def capacity_additions_by_year(spark: SparkSession, data_dir: str,
                               inventory_start: str = INVENTORY_START) -> DataFrame:
    """New capacity per year and source, from each generator's first month (not the inventory's first)."""
    edges = _generator_edges(_snapshots(spark, data_dir), first=True)
    return _by_year_and_source(edges.where(F.col("period") != inventory_start))


def state_capacity_additions(spark: SparkSession, data_dir: str,
                             inventory_start: str = INVENTORY_START) -> DataFrame:
    """New capacity per state, year and source; the state is that of the generator's first record."""
    edges = _generator_edges(_snapshots(spark, data_dir), first=True, extra=["stateid"])
    located = edges.where(F.col("period") != inventory_start).withColumnRenamed("stateid", "state")
    return _by_year_and_source(located, ["state"])


def capacity_retirements_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity leaving per year and source, from each generator's last month (not the inventory's last)."""
    snapshots = _snapshots(spark, data_dir)
    latest_month = snapshots.select(F.max("period")).scalar()
    edges = _generator_edges(snapshots, first=False)
    return _by_year_and_source(edges.where(F.col("period") != latest_month))


def inventory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month from the first to the last: current records, generators, plants and raw landings.

    One pass: the latest-landing aggregate also counts each key's landings, so
    raw and current counts come from the same shuffle.  A month without records
    appears with zeros.
    """
    snapshots = _snapshots(spark, data_dir)
    per_key = snapshots.groupBy(*SNAPSHOT_KEY).agg(F.count(F.lit(1)).alias("landings"))
    per_plant = per_key.groupBy("period", "plant_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("landings").alias("landings"))
    per_month = per_plant.groupBy("period").agg(
        F.sum("n").alias("records"), F.count(F.lit(1)).alias("plants"),
        F.sum("landings").alias("landings"))
    bounds = per_month.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    spine = bounds.select(F.explode(F.sequence(
        F.to_date("lo", "yyyy-MM"), F.to_date("hi", "yyyy-MM"), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    joined = spine.select(F.date_format("m", "yyyy-MM").alias("period")).join(per_month, "period", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "period",
        F.coalesce("records", zero).alias("records"),
        F.coalesce("records", zero).alias("generators"),
        F.coalesce("plants", zero).alias("plants"),
        F.coalesce("landings", zero).alias("landings"),
    )


def plant_monthly_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and month: current generators, their MW and how many are operating."""
    current = latest_per_key(_snapshots(spark, data_dir), SNAPSHOT_KEY, "fetched_at",
                             {"mw": to_number(capacity_text(), 0.0), "operating": F.col("status") == "OP"})
    return current.groupBy("plant_id", "period").agg(
        F.count(F.lit(1)).alias("generators"),
        F.sum("mw").alias("mw"),
        F.count_if("operating").alias("operating"),
    )


def approx_distinct_generators(spark: SparkSession, data_dir: str,
                               relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct generators per state and year over all landings (HyperLogLog++)."""
    snapshots = _snapshots(spark, data_dir)
    return snapshots.groupBy("stateid", year_prefix("period").alias("year")).agg(
        F.approx_count_distinct(F.struct(*GENERATOR), relative_error)
         .cast("double").alias("generators"))


QUANTILES = [0.5, 0.9, 0.99]


def approx_capacity_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of generator MW per source, latest December.

    ``percentile_approx`` keeps a bounded sketch per source, so a source with a
    huge number of generators never gathers them in one place.
    """
    snapshots = _snapshots(spark, data_dir)
    december = snapshots.where(is_december())
    latest = december.select(F.max("period")).scalar()
    current = latest_per_key(december.where(F.col("period") == latest), SNAPSHOT_KEY, "fetched_at",
                             {"technology": F.col("technology"), "mw": to_number(capacity_text())})
    sized = current.where(F.col("mw").isNotNull()).select(technology_source().alias("source"), "mw")
    q = sized.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("mw", QUANTILES, accuracy).alias("_q"))
    return q.select("source", "n", *[F.col("_q")[i].alias(name)
                                      for i, name in enumerate(["p50", "p90", "p99"])])


def generator_uprates_of(snapshots: DataFrame) -> DataFrame:
    """Months in which a generator's current summer rating differs from its previous known month.

    Months whose current rating is not a number are skipped, so the change is
    against the last month with a known rating.  The window is per generator
    over its de-duplicated months (one row per month), so no group outgrows a
    generator's history.
    """
    current = latest_per_key(snapshots, SNAPSHOT_KEY, "fetched_at", {"mw": to_number(capacity_text())})
    known = current.where(F.col("mw").isNotNull())
    history = Window.partitionBy(*GENERATOR).orderBy("period")
    stepped = known.select(*GENERATOR, "period", "mw",
                           F.lag("period").over(history).alias("previous_period"),
                           F.lag("mw").over(history).alias("previous_mw"))
    changed = stepped.where(F.col("previous_mw").isNotNull() & (F.col("mw") != F.col("previous_mw")))
    return changed.select(*GENERATOR, "period", "previous_period", "previous_mw", "mw",
                          (F.col("mw") - F.col("previous_mw")).alias("change"))


def generator_uprates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generators whose rated capacity changes between months, with the change and the month it took effect."""
    return generator_uprates_of(_snapshots(spark, data_dir))
