"""Declared schemas of the landed tables.

Tables are always read with these schemas: no inference, no surprises when a
new load changes a type, and Parquet column pruning applies to what a job uses.
Measures that land as text stay text here and are parsed by the reports.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


PLANTS = _schema(
    ("plant_id", LongType()), ("plant_name", StringType()), ("operator_name", StringType()),
    ("state", StringType()), ("county", StringType()), ("balancing_authority", StringType()),
    ("sector_id", StringType()), ("primary_kind", StringType()), ("latitude", DoubleType()),
    ("longitude", DoubleType()), ("first_operating_year", IntegerType()),
    ("plant_status", StringType()), ("updated_at", TimestampType()),
)

GENERATOR_SNAPSHOTS = _schema(
    ("period", StringType()), ("plant_id", LongType()), ("generator_id", StringType()),
    ("stateid", StringType()), ("technology", StringType()), ("energy_source_code", StringType()),
    ("prime_mover_code", StringType()), ("status", StringType()),
    ("net_summer_capacity_mw", StringType()), ("net_summer_capacity", StringType()),
    ("net_winter_capacity_mw", StringType()), ("operating_year_month", StringType()),
    ("page_id", LongType()), ("fetched_at", TimestampType()),
)

GENERATION_RECORDS = _schema(
    ("period", StringType()), ("plant_id", LongType()), ("location", StringType()),
    ("sectorid", StringType()), ("fueltypeid", StringType()), ("generation", StringType()),
    ("generation_units", StringType()), ("page_id", LongType()), ("fetched_at", TimestampType()),
)

COUNTRY_ENERGY = _schema(
    ("country", StringType()), ("year", IntegerType()), ("iso_code", StringType()),
    ("population", LongType()), ("coal_electricity", DoubleType()),
    ("oil_electricity", DoubleType()), ("gas_electricity", DoubleType()),
    ("nuclear_electricity", DoubleType()), ("hydro_electricity", DoubleType()),
    ("wind_electricity", DoubleType()), ("solar_electricity", DoubleType()),
    ("biofuel_electricity", DoubleType()),
    ("other_renewable_exc_biofuel_electricity", DoubleType()),
)

CAPACITY_SERIES = _schema(
    ("entity", StringType()), ("code", StringType()), ("date", IntegerType()),
    ("series", StringType()), ("is_aggregate_series", BooleanType()),
    ("capacity_gw", DoubleType()), ("capacity_share_pct", DoubleType()),
)

CONSUMPTION_RECORDS = _schema(
    ("period", StringType()), ("productId", StringType()), ("productName", StringType()),
    ("activityId", StringType()), ("activityName", StringType()),
    ("countryRegionId", StringType()), ("countryRegionName", StringType()),
    ("countryRegionTypeId", StringType()), ("unit", StringType()), ("value", StringType()),
)

CAPACITY_STATEMENTS = _schema(
    ("MSN", StringType()), ("YYYYMM", IntegerType()), ("Value", StringType()),
    ("Column_Order", IntegerType()), ("Description", StringType()), ("Unit", StringType()),
)

API_RESPONSES = _schema(
    ("response_id", LongType()), ("route", StringType()), ("request_params", StringType()),
    ("request_offset", IntegerType()), ("fetched_at", TimestampType()),
    ("http_status", IntegerType()), ("body", StringType()),
)

LANDED_FILES = _schema(
    ("file_name", StringType()), ("line_no", IntegerType()), ("line", BinaryType()),
)

SCHEMAS: dict[str, StructType] = {
    "plants": PLANTS,
    "generator_snapshots": GENERATOR_SNAPSHOTS,
    "generation_records": GENERATION_RECORDS,
    "country_energy": COUNTRY_ENERGY,
    "capacity_series": CAPACITY_SERIES,
    "consumption_records": CONSUMPTION_RECORDS,
    "capacity_statements": CAPACITY_STATEMENTS,
    "api_responses": API_RESPONSES,
    "landed_files": LANDED_FILES,
}

# JSON bodies of landed API responses.  Records are string maps, so a field that
# lands as a number, as text or as null is read the same way.
DATA_PAGE_BODY = "struct<response: struct<data: array<map<string, string>>>>"
FACET_PAGE_BODY = "struct<response: struct<facets: array<map<string, string>>>>"
