"""Reports from the monthly sector capacity statement (million kW, one row per series and month).

The statement carries monthly rows and an annual row (month 13), 'Not
Available' placeholders, a 'Total' row per month and descriptions whose
trailing blank varies.  The year-end figure of a source is its last non-null
value of the year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import to_number
from gridlens.functions.text import clean_label, map_values
from gridlens.operators.categories import complete_categories, fold_children
from gridlens.operators.mix import ordinal_of, stack_bands
from gridlens.operators.quality import check_status
from gridlens.operators.spells import month_number, month_text
from gridlens.plans.capacity import capacity_gw_of
from gridlens.plans.generation import latest_year_rank_of
from gridlens.session import work_path
from gridlens.sources.sinks import write_table
from gridlens.sources.tables import read_table
from gridlens.vocab import CAPACITY_SOURCES, STATEMENT_CHILDREN, STATEMENT_SOURCES, STATEMENT_SUFFIX

NOT_AVAILABLE = "Not Available"
SHARES_FROM_YEAR = 2000


def _statements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "capacity_statements")


def year_end_figures(statements: DataFrame) -> DataFrame:
    """(year, source, value): each source's year-end figure, every occurring source in every year.

    Per year and trimmed description, the non-null value with the greatest
    YYYYMM wins (the annual month-13 row beats December); a year without one is
    0.  Wood and Waste are added into Wood/Waste.
    """
    description = clean_label("Description")
    kept = (statements
            .where(~F.col("Value").eqNullSafe(NOT_AVAILABLE))
            .where(~F.coalesce(F.lower(description).contains("total"), F.lit(False))))
    value = to_number("Value")
    rows = kept.select(
        F.substring(F.col("YYYYMM").cast("string"), 1, 4).cast("int").alias("year"),
        description.alias("description"), "YYYYMM", value.alias("value"))
    last = rows.groupBy("year", "description").agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.struct("YYYYMM", "value")))
         .alias("value"))
    prefix = F.regexp_replace("description", r"\Q" + STATEMENT_SUFFIX + r"\E$", "")
    sourced = last.select("year", map_values(prefix, STATEMENT_SOURCES).alias("source"),
                          F.coalesce("value", F.lit(0.0)).alias("value"))
    totals = (sourced.where(F.col("source").isNotNull())
                     .groupBy("year", "source").agg(F.sum("value").alias("value")))
    complete = complete_categories(totals, [], "year", "source", "value", CAPACITY_SOURCES, "present")
    return complete.withColumn("value", F.coalesce("value", F.lit(0.0)))


def year_end_capacity_shares_of(statements: DataFrame, from_year: int = SHARES_FROM_YEAR) -> DataFrame:
    """(year, source, share) from ``from_year``; null when the year's sum is 0."""
    figures = year_end_figures(statements).where(F.col("year") >= from_year)
    total = F.sum("value").over(Window.partitionBy("year"))
    return figures.select("year", "source", F.when(total != 0, F.col("value") / total).alias("share"))


def year_end_capacity_shares(spark: SparkSession, data_dir: str, table_path: str | None = None
                             ) -> DataFrame:
    """Year-end capacity shares of eleven sources from the sector statement, from 2000 on, written as a table."""
    path = write_table(year_end_capacity_shares_of(_statements(spark, data_dir)),
                       table_path or work_path(spark, "year_end_capacity_shares"))
    return spark.read.parquet(path)


def year_end_capacity_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-area bands of the statement's year-end capacity shares."""
    shares = year_end_capacity_shares_of(_statements(spark, data_dir))
    banded = stack_bands(shares, ["year"], ordinal_of("source", CAPACITY_SOURCES), "share")
    return banded.select("year", "source", "share", "lower", "upper")


def year_end_capacity_latest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statement's sources ranked by year-end capacity share in its latest year."""
    return latest_year_rank_of(year_end_capacity_shares_of(_statements(spark, data_dir)))


def statement_total_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's published total capacity against the sum of its source rows."""
    statements = _statements(spark, data_dir)
    is_total = F.col("Description").startswith("Total")
    value = to_number("Value")
    per_month = statements.groupBy("YYYYMM").agg(
        F.max(is_total).alias("_has_total"),
        F.max(F.when(is_total, value)).alias("published"),
        F.coalesce(F.sum(F.when(~is_total, value)), F.lit(0.0)).alias("detail"),
    ).where("_has_total")
    diff = F.col("published") - F.col("detail")
    return per_month.select(
        F.col("YYYYMM").alias("yyyymm"), "published", "detail", diff.alias("diff"),
        check_status(diff, F.col("published").isNull()).alias("status"))


def earliest_statement_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` statement rows in time order, as landed (a top-n, not a scan of everything)."""
    statements = _statements(spark, data_dir)
    return (statements.orderBy("YYYYMM", "Column_Order", "MSN").limit(n)
                      .select("MSN", "YYYYMM", "Value", "Column_Order", "Description", "Unit"))


def inventory_vs_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-end GW summed from the generator inventory beside the sector statement's figure."""
    inventory = capacity_gw_of(read_table(spark, data_dir, "generator_snapshots"), active_only=False)
    statement = year_end_figures(_statements(spark, data_dir))
    joined = (inventory.withColumnRenamed("gw", "inventory_gw")
                       .join(statement.withColumnRenamed("value", "statement_gw"),
                             ["year", "source"], "full"))
    return joined.select("year", "source", "inventory_gw", "statement_gw",
                         (F.col("inventory_gw") - F.col("statement_gw")).alias("diff"))


def statement_monthly_capacity_of(statements: DataFrame) -> DataFrame:
    """(yyyymm, source, gw, filled): every calendar month of every source, with gaps filled.

    A month without a number keeps the description's latest earlier one, or 0 before the first;
    ``filled`` tells whether any part of the figure is such a stand-in.  A child category counts as
    its parent if the parent has rows of its own, and is dropped otherwise.
    """
    description = clean_label("Description")
    period = F.col("YYYYMM").cast("string")
    kept = statements.where(
        ~F.col("Value").eqNullSafe(NOT_AVAILABLE) & ~F.lower(description).contains("total")
        & period.rlike("^[0-9]{4}(0[1-9]|1[0-2])$"))
    prefix = F.regexp_replace(description, r"\Q" + STATEMENT_SUFFIX + r"\E$", "")
    known = map_values(prefix, STATEMENT_SOURCES | {child: child for child in STATEMENT_CHILDREN})
    figures = kept.groupBy(
        description.alias("description"), known.alias("source"),
        month_number(F.concat(F.left(period, F.lit(4)), F.lit("-"), F.right(period, F.lit(2)))).alias("month"),
    ).agg(F.sum(to_number("Value")).alias("value")).where("source is not null")
    folded = fold_children(figures, "source", STATEMENT_CHILDREN)
    # An empty cell for every month joins the figures of each description, so that no month is missing.
    everything = Window.partitionBy()
    spans = folded.groupBy("description", "source").agg(F.min("month").alias("low"), F.max("month").alias("high"))
    axis = F.sequence(F.min("low").over(everything), F.max("high").over(everything))
    empty = spans.select("description", "source", axis.alias("months")).select(
        "description", "source", F.explode("months").alias("month"), F.lit(None).cast("double").alias("value"))
    cells = folded.unionByName(empty).groupBy("description", "source", "month").agg(F.sum("value").alias("value"))
    so_far = Window.partitionBy("description", "source").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    held = cells.withColumn("held", F.coalesce(F.last("value", ignorenulls=True).over(so_far), F.lit(0.0)))
    months = held.groupBy("month", "source").agg(F.sum("held").alias("gw"), F.max(F.isnull("value")).alias("filled"))
    return months.select(F.replace(month_text("month"), F.lit("-"), F.lit("")).cast("int").alias("yyyymm"),
                         "source", "gw", "filled")


def statement_monthly_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete monthly capacity series per source from the sector statement (million kW)."""
    return statement_monthly_capacity_of(_statements(spark, data_dir))
