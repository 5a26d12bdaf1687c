"""Regional generation cross-tab: region and fuel rows, one column per year (GWh).

The export has a title line, a header with padded year names, quoted numbers
with thousands separators, '-' and blank cells, padded labels, published
'<Region> Total' subtotal rows and a 'Total' region with whole-system figures.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.numbers import accounting_number
from gridlens.functions.text import clean_label
from gridlens.operators.mix import ordinal_of, stack_bands
from gridlens.operators.quality import check_status
from gridlens.sources.landed_files import cell, landed_csv
from gridlens.sources.tables import read_table
from gridlens.vocab import REGIONAL_FUELS, REGIONAL_STACK, REGIONAL_YEARS

REGIONAL_FILE = "regional/system_generation_2012_2024.csv"
HEADER_LINE = 2
IN_STATE = ["California"]
IMPORT_REGIONS = ["Northwest", "Southwest"]
SYSTEM_REGION = ["Total"]
SUBTOTAL_REGIONS = ["California", "Northwest", "Southwest"]
TOTAL_MARK = "Total"


def regional_cells(lines: DataFrame, file_name: str = REGIONAL_FILE,
                   years: Sequence[int] = REGIONAL_YEARS) -> DataFrame:
    """(region, fuel, year, gwh): one row per cross-tab row and year column.

    Labels are trimmed of Unicode white space; a cell is a number once its
    commas are removed, anything else ('-', blank) is 0.
    """
    rows = landed_csv(lines, file_name, HEADER_LINE)
    entries = [F.struct(F.lit(y).alias("year"), accounting_number(cell(str(y))).alias("gwh"))
               for y in years]
    return rows.select(clean_label(cell("Region")).alias("region"),
                       clean_label(cell("Fuel Type")).alias("fuel"),
                       F.explode(F.array(*entries)).alias("e")).select("region", "fuel", "e.*")


def regional_generation_of(lines: DataFrame, regions: Sequence[str], drop_subtotals: bool = True
                           ) -> DataFrame:
    """(year, fuel, gwh): the listed fuels summed over ``regions``, per year."""
    cells = regional_cells(lines).where(F.col("region").isin(list(regions)))
    if drop_subtotals:
        cells = cells.where(~F.col("fuel").contains(TOTAL_MARK))
    cells = cells.where(F.col("fuel").isin(REGIONAL_FUELS))
    return cells.groupBy("year", "fuel").agg(F.sum("gwh").alias("gwh"))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def in_state_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-state generation in GWh by fuel and year."""
    return regional_generation_of(_lines(spark, data_dir), IN_STATE)


def imported_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Imported generation in GWh by fuel and year: the two exporting regions added."""
    return regional_generation_of(_lines(spark, data_dir), IMPORT_REGIONS)


def system_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published whole-system generation in GWh by fuel and year (the 'Total' region as given)."""
    return regional_generation_of(_lines(spark, data_dir), SYSTEM_REGION, drop_subtotals=False)


def regional_subtotal_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's published subtotal row against the sum of its fuel rows, per year.

    One aggregate per year computes every region's published and summed figures,
    then each year row is expanded into one row per region, so every region
    appears for every year even when it has no rows.
    """
    cells = regional_cells(_lines(spark, data_dir)).where(F.col("region").isin(SUBTOTAL_REGIONS))
    aggregates = []
    for i, region in enumerate(SUBTOTAL_REGIONS):
        mine = F.col("region") == F.lit(region)
        aggregates += [
            F.max(F.when(mine & (F.col("fuel") == f"{region} {TOTAL_MARK}"), F.col("gwh"))).alias(f"p{i}"),
            F.sum(F.when(mine & ~F.col("fuel").contains(TOTAL_MARK), F.col("gwh"))).alias(f"d{i}"),
        ]
    per_year = cells.groupBy("year").agg(*aggregates)
    entries = [F.struct(F.lit(r).alias("region"), F.col(f"p{i}").alias("published"),
                        F.coalesce(F.col(f"d{i}"), F.lit(0.0)).alias("detail"))
               for i, r in enumerate(SUBTOTAL_REGIONS)]
    long = per_year.select("year", F.explode(F.array(*entries)).alias("e")).select("year", "e.*")
    diff = F.col("published") - F.col("detail")
    return long.select("region", "year", "published", "detail", diff.alias("diff"),
                       check_status(diff, F.col("published").isNull()).alias("status"))


def regional_import_share_of(lines: DataFrame) -> DataFrame:
    """(year, fuel, imported_gwh, system_gwh, share): imports over the published system figure.

    One aggregate per year and fuel computes both sides from the same cells;
    the share is null where the system figure is 0.
    """
    cells = (regional_cells(lines)
             .where(F.col("region").isin([*IMPORT_REGIONS, *SYSTEM_REGION]))
             .where(F.col("fuel").isin(REGIONAL_FUELS)))
    imported = F.col("region").isin(IMPORT_REGIONS)
    totals = cells.groupBy("year", "fuel").agg(
        F.coalesce(F.sum(F.when(imported, F.col("gwh"))), F.lit(0.0)).alias("imported_gwh"),
        F.sum(F.when(~imported, F.col("gwh"))).alias("system_gwh"))
    share = F.when(F.col("system_gwh") != 0, F.col("imported_gwh") / F.col("system_gwh"))
    return totals.select("year", "fuel", "imported_gwh", "system_gwh", share.alias("share"))


def regional_import_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of imported generation in the published system total, per year and fuel."""
    return regional_import_share_of(_lines(spark, data_dir))


def regional_generation_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked bands in GWh of the in-state, imported and published whole-system generation."""
    views = {"in_state": in_state_generation, "imported": imported_generation, "system": system_generation}
    rows = reduce(DataFrame.unionByName, (
        view(spark, data_dir).withColumn("view", F.lit(name)) for name, view in views.items()))
    return stack_bands(rows, ["view", "year"], ordinal_of("fuel", REGIONAL_STACK), "gwh").select(
        "view", "year", "fuel", "gwh", "lower", "upper")
