"""Reports read from landed text exports (stored one row per line).

Each export is decoded per file (UTF-8, else Windows-1252), split into cells
and addressed by header name or column position.  Everything is
expressed over the line table, so many files (or many versions of a file)
are processed by the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.functions.numbers import convert_unit, to_number
from gridlens.functions.text import format_percent_label
from gridlens.operators.mix import rank_rows
from gridlens.sources.landed_files import cell, cell_at, csv_records, decoded_lines, file_encodings, landed_csv, record_cells
from gridlens.sources.tables import read_table
from gridlens.vocab import MIX_EXCLUDED_LABELS, MMBTU_PER_BARREL

PRICE_FILE = "prices/commodity_prices_monthly.csv"
PRICE_HEADER_LINE = 7
HISTORY_FILE = "history/us_generation_shares_1920_2021.csv"
HISTORY_PREAMBLE_LINES = 19
WORLD_MIX_FILE = "world/world_generation_by_source.csv"
RANK_YEAR = 2021
LABEL_THRESHOLD_PCT = 3.0


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def decode_landed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed line decoded with its file's encoding, untouched."""
    return decoded_lines(_lines(spark, data_dir)).select("file_name", "line_no", "text")


def landed_file_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: the encoding used to decode it and its number of lines."""
    return file_encodings(_lines(spark, data_dir))


def landed_csv_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed text export as CSV cells, quoted line breaks included."""
    return record_cells(csv_records(_lines(spark, data_dir)))


def fuel_prices_of(lines: DataFrame, file_name: str = PRICE_FILE,
                   header_line: int = PRICE_HEADER_LINE) -> DataFrame:
    """Monthly prices from a spreadsheet export: columns 0 date, 1 oil, 7 US gas, 8 European gas.

    Lines whose first cell is not a 'YYYYMmm' month (units, codes, notes) are dropped.
    """
    rows = landed_csv(lines, file_name, header_line)
    date = cell_at(0)
    period = F.when(date.rlike(r"^[0-9]{4}M[0-9]{2}\z"), F.try_to_date(date, "yyyy'M'MM"))
    prices = rows.select(period.alias("period"),
                         to_number(cell_at(1)).alias("oil_avg"),
                         to_number(cell_at(7)).alias("gas_us"),
                         to_number(cell_at(8)).alias("gas_eu"))
    return (prices.where(F.col("period").isNotNull())
                  .withColumn("oil_mmbtu", convert_unit("oil_avg", divide_by=MMBTU_PER_BARREL)))


def fuel_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly oil and gas prices, with oil also in dollars per MMBtu."""
    return fuel_prices_of(_lines(spark, data_dir))


def historical_shares_of(lines: DataFrame, file_name: str = HISTORY_FILE,
                         preamble_lines: int = HISTORY_PREAMBLE_LINES) -> DataFrame:
    """(year, source, share, lower, upper) from a shares file with a preamble.

    The header follows the preamble; its first column is the year and every
    other column a source, stacked in header order.
    """
    rows = landed_csv(lines, file_name, preamble_lines + 1)
    pairs = F.arrays_zip(F.col("header").alias("name"), F.col("cells").alias("text"))
    long = rows.select(cell("Year").cast("int").alias("year"),
                       F.posexplode(pairs).alias("pos", "p"))
    long = long.where((F.col("pos") > 0) & F.col("p.name").isNotNull())
    shares = long.select("year", F.col("p.name").alias("source"), "pos",
                         to_number("p.text").alias("share"))
    w = Window.partitionBy("year").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    filled = F.coalesce("share", F.lit(0.0))
    banded = shares.withColumn("lower", F.coalesce(F.sum(filled).over(w), F.lit(0.0)))
    return banded.select("year", "source", "share", "lower", (F.col("lower") + filled).alias("upper"))


def historical_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Historical generation shares 1920-2021 with stacked bands, from a file with a preamble."""
    return historical_shares_of(_lines(spark, data_dir))


def historical_mix_ranking(spark: SparkSession, data_dir: str, year: int = RANK_YEAR) -> DataFrame:
    """Sources ranked by their historical share in ``year`` (no rows if the year is absent)."""
    shares = historical_shares_of(_lines(spark, data_dir)).where(F.col("year") == year)
    ranked = rank_rows(shares, [], [F.col("share").desc_nulls_last(), F.col("source").asc()])
    return ranked.select("year", "source", "share", F.col("rank").cast("int"))


def latest_generation_mix_of(lines: DataFrame, file_name: str = WORLD_MIX_FILE) -> DataFrame:
    """The latest year's mix in percent, largest first, with bar segment positions and label flags.

    Values are summed per year and label first; the latest year is then found on
    that small table, so the file is read once.
    """
    rows = landed_csv(lines, file_name, 1, lower_header=True)
    values = rows.select(cell("electricity generation in world").alias("source"),
                         to_number(cell("value")).alias("value"),
                         cell("year").cast("int").alias("year"))
    per_source = values.groupBy("year", "source").agg(F.sum("value").alias("value"))
    latest_year = F.max("year").over(Window.partitionBy())
    latest = per_source.withColumn("_latest", latest_year).where(F.col("year") == F.col("_latest"))
    kept = latest.where(~F.col("source").isin(MIX_EXCLUDED_LABELS) & F.col("source").isNotNull())
    total = F.sum("value").over(Window.partitionBy("year"))
    pct = kept.withColumn("pct", F.when(total != 0, F.lit(100.0) * F.col("value") / total))
    order = [F.col("pct").desc(), F.col("source").asc()]
    w = Window.partitionBy("year").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    left = F.coalesce(F.sum("pct").over(w), F.lit(0.0))
    return (pct.withColumn("seg_left", left)
               .select("year", "source", "pct", "seg_left",
                       (F.col("seg_left") + F.col("pct") / 2).alias("seg_mid"),
                       (F.col("pct") > LABEL_THRESHOLD_PCT).alias("labelled")))


def latest_generation_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest world generation mix in percent with segment positions for a bar."""
    return latest_generation_mix_of(_lines(spark, data_dir))


def mix_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text labels such as 'Coal: 35.1%' for the labelled segments of the latest mix."""
    mix = latest_generation_mix_of(_lines(spark, data_dir)).where("labelled")
    return mix.select("source", format_percent_label("source", "pct").alias("label"))
