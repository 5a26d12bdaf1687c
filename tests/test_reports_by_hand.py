"""Reports on inventory, plants, revisions and consumption, on small tables worked out by hand."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from gridlens.catalog import REPORTS
from gridlens.operators.landing import append_batch, compact, read_current
from gridlens.sources.schemas import SCHEMAS
from tests.conftest import make_tables, ts


def _rows(spark, folder, name):
    return sorted((tuple(r) for r in REPORTS[name](spark, folder).collect()), key=str)


def _unit(period, generator="A", mw="10", technology="Nuclear", fetched="2024-01-01", plant=1, status="OP"):
    return {"period": period, "plant_id": plant, "generator_id": generator, "stateid": "TX", "technology": technology,
            "status": status, "net_summer_capacity_mw": mw, "page_id": 1, "fetched_at": ts(fetched)}


def _generation(period, plant, code, value, fetched="2024-01-01"):
    return {"period": period, "plant_id": plant, "location": "TX", "sectorid": "1", "fueltypeid": code,
            "generation": value, "page_id": 1, "fetched_at": ts(fetched)}


def test_additions_and_retirements_leave_out_the_ends_of_the_inventory(spark, scratch):
    make_tables(spark, scratch, {"generator_snapshots": [
        _unit("2008-01"), _unit("2010-05"),                                # there from the start: no addition
        _unit("2009-03", "B", "5"), _unit("2009-03", "B", "7", fetched="2024-02-01"), _unit("2011-06", "B", "8"),
        _unit("2009-11", "C", "NA"), _unit("2012-01", "C", "3"),           # there to the end: no retirement
        _unit("2010-01", "A", "4", "Landfill Gas", plant=2)]})
    assert _rows(spark, scratch, "capacity_additions_by_year") == [(2009, "Nuclear", 2, 7.0), (2010, "Other", 1, 4.0)]
    assert _rows(spark, scratch, "capacity_retirements_by_year") == [
        (2010, "Nuclear", 1, 10.0), (2010, "Other", 1, 4.0), (2011, "Nuclear", 1, 8.0)]


def test_coverage_counts_landings_and_shows_missing_months(spark, scratch):
    make_tables(spark, scratch, {"generator_snapshots": [
        _unit("2019-12"), _unit("2019-12", fetched="2024-02-01"), _unit("2019-12", "B"), _unit("2019-12", plant=2),
        _unit("2020-02")]})
    assert _rows(spark, scratch, "inventory_coverage") == [
        ("2019-12", 3, 3, 2, 4), ("2020-01", 0, 0, 0, 0), ("2020-02", 1, 1, 1, 1)]


def test_revisions_need_two_landing_times(spark, scratch):
    first, second, third = "2024-01-01", "2024-03-01", "2024-02-01"
    make_tables(spark, scratch, {"generation_records": [
        _generation("2023-01", 1, "NG", "5", first), _generation("2023-01", 1, "NG", "7", second),
        _generation("2023-01", 1, "NG", "6", third),
        _generation("2023-02", 1, "NG", "5", first), _generation("2023-02", 1, "NG", "5", first)]})  # a copy, no revision
    assert _rows(spark, scratch, "revision_report") == [(1, "NG", "2023-01", 3, ts(first), ts(second), "5", "7")]


def test_published_totals_against_their_fuels(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _generation("2023-01", 1, "ALL", "9"), _generation("2023-01", 1, "NG", "5"), _generation("2023-01", 1, "XX", "4"),
        _generation("2023-02", 1, "ALL", "9"), _generation("2023-02", 1, "NG", "5"),
        _generation("2023-03", 1, "ALL", "W"), _generation("2023-03", 1, "NG", "5"),
        _generation("2023-04", 1, "ALL", "0"), _generation("2023-04", 2, "NG", "5")]})
    assert _rows(spark, scratch, "plant_total_reconciliation") == [
        (1, "2023-01", 9.0, 9.0, 0.0, "SUCCESS"), (1, "2023-02", 9.0, 5.0, 4.0, "FAILURE"),
        (1, "2023-03", None, 5.0, None, "SKIPPED"), (1, "2023-04", 0.0, 0.0, 0.0, "SUCCESS")]


def test_top_operators_add_their_plants_and_break_ties_by_name(spark, scratch):
    plants = [{"plant_id": i, "operator_name": f"Operator {i:02}"} for i in range(1, 12)]
    make_tables(spark, scratch, {
        "plants": [*plants, {"plant_id": 12, "operator_name": "Operator 11"}, {"plant_id": 13}],
        "generation_records": [*[_generation("2023-01", i, "NG", "5") for i in range(1, 13)],
                               _generation("2023-01", 13, "NG", "99"), _generation("2023-01", 14, "NG", "99"),
                               _generation("2023-01", 1, "ALL", "99")]})
    assert sorted(_rows(spark, scratch, "operator_generation_top10"), key=lambda r: r[1]) == [
        (2023, 1, "Operator 11", 10.0), *[(2023, i + 1, f"Operator {i:02}", 5.0) for i in range(1, 10)]]


def test_capacity_factor_counts_the_hours_of_reported_months(spark, scratch):
    make_tables(spark, scratch, {
        "generator_snapshots": [_unit("2020-02", mw="10"), _unit("2020-02", "B", "NA"), _unit("2020-03", mw="20"),
                                _unit("2020-03", plant=2, mw="0"), _unit("2020-03", plant=3)],
        "generation_records": [_generation("2020-02", 1, "NG", "1000"), _generation("2020-07", 1, "XX", "500"),
                               _generation("2020-02", 1, "ALL", "9999"), _generation("2020-03", 2, "NG", "5")]})
    hours = 10 * 29 * 24 + 20 * 31 * 24
    assert _rows(spark, scratch, "plant_capacity_factor") == [
        (1, 2020, 1500.0, float(hours), 1500 / hours), (2, 2020, 5.0, 0.0, None)]


def test_world_beside_national_consumption(spark, scratch):
    national = [("1979-12", "CLTCBUS", "900"), ("1980-01", "CLTCBUS", "1000"), ("1980-02", "CLTCBUS", "500"),
                ("1982-01", "CLTCBUS", "Not Available"), ("1980-01", "OTHER", "7")]
    body = json.dumps({"response": {"data": [dict(zip(("period", "msn", "value"), r)) for r in national]}})

    def world(year, product, value, **other):
        return {"period": year, "productId": "7", "productName": product, "activityId": "2", "countryRegionId": "WORL",
                "unit": "QBTU", "value": value, **other}

    make_tables(spark, scratch, {
        "api_responses": [{"response_id": 1, "route": "total-energy/data", "request_params": "{}", "request_offset": 0,
                           "fetched_at": ts("2025-01-01"), "http_status": 200, "body": body}],
        "consumption_records": [
            world("1979", "Coal", "1"), world("1980", "Coal", "70"), world("1980", "Dry natural gas", "50"),
            world("1980", "Coal", "3", unit="MTOE"), world("1980", "Coal", "3", countryRegionId="USA"),
            world("1981", "Coal", "--"), world("2025", "Coal", "1")]})
    assert _rows(spark, scratch, "world_vs_national_consumption") == [
        (1980, "Coal", 70.0, 1.5), (1980, "Natural Gas", 50.0, None), (1981, "Coal", None, 0.0), (1982, "Coal", None, 0.0)]


def test_a_compacted_table_holds_the_current_rows_once(spark, scratch):
    schema, keys = SCHEMAS["generation_records"], ["plant_id", "fueltypeid", "period"]
    year = ("year", F.substring("period", 1, 4))

    def batch(*rows):
        return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)

    old, new = f"{scratch}/landed", f"{scratch}/compacted"
    append_batch(batch(_generation("2023-01", 1, "NG", "5"), _generation("2022-01", 1, "NG", "3")), old, year)
    append_batch(batch(_generation("2023-01", 1, "NG", "6", "2024-02-01")), old, year)
    compact(spark, old, new, schema, keys, "fetched_at", year)
    assert spark.read.parquet(new).count() == 2 and spark.read.parquet(old).count() == 3
    assert sorted(r.generation for r in read_current(spark, new, schema, keys).collect()) == ["3", "6"]
