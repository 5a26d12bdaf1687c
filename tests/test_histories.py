"""Histories, long spans and load reviews on small tables worked out by hand."""

from __future__ import annotations

import os

import pytest

from gridlens.catalog import REPORTS
from gridlens.operators.categories import fold_children
from gridlens.plans.consumption import fossil_fuel_cost_of
from gridlens.plans.statement import statement_monthly_capacity_of
from gridlens.sources import landed_files
from tests.conftest import data_root, make_tables, ts


def _generation(period, plant, code, value, fetched="2024-01-01", location="TX"):
    return {"period": period, "plant_id": plant, "location": location, "sectorid": "1", "fueltypeid": code,
            "generation": value, "page_id": 1, "fetched_at": ts(fetched)}


def _unit(period, status="OP", mw="5", generator="A", fetched="2024-01-01", since="2010-06", technology="Nuclear"):
    return {"period": period, "plant_id": 1, "generator_id": generator, "stateid": "TX", "technology": technology,
            "status": status, "net_summer_capacity_mw": mw, "operating_year_month": since, "page_id": 1,
            "fetched_at": ts(fetched)}


def _rows(spark, folder, name):
    return sorted((tuple(r) for r in REPORTS[name](spark, folder).collect()), key=str)


def test_a_missing_month_splits_a_spell_and_a_new_year_does_not(spark, scratch):
    make_tables(spark, scratch, {"generator_snapshots": [
        _unit("2019-11", "OS"), _unit("2019-12", "OS"), _unit("2020-01", "OS", mw="7"), _unit("2020-03", "OS"),
        _unit("2020-04", "OS"), _unit("2020-04", "OP", fetched="2024-02-01"),  # corrected later: it ran
        _unit("2020-05", "OS", mw="NA"), _unit("2020-05", "OP", generator="B")]})
    assert _rows(spark, scratch, "out_of_service_spells") == [
        (1, "A", "2019-11", "2020-01", 3, 7.0, False), (1, "A", "2020-03", "2020-03", 1, 5.0, False),
        (1, "A", "2020-05", "2020-05", 1, 0.0, True)]
    history = [r[2:] for r in _rows(spark, scratch, "generator_history") if r[1] == "A"]
    assert history == [("2019-11", "2019-12", 2, "OS", "Nuclear", 5.0, False), ("2020-01", "2020-01", 1, "OS", "Nuclear", 7.0, False),
                       ("2020-03", "2020-03", 1, "OS", "Nuclear", 5.0, False), ("2020-04", "2020-04", 1, "OP", "Nuclear", 5.0, False),
                       ("2020-05", "2020-05", 1, "OS", "Nuclear", None, True)]


def test_mean_age_is_weighted_and_unknown_without_capacity(spark, scratch):
    make_tables(spark, scratch, {"generator_snapshots": [
        _unit("2020-12", mw="30", since="2010-12"), _unit("2020-12", mw="10", since="2020-06", generator="B"),
        _unit("2020-12", mw="9", since="2021-01", generator="C"), _unit("2020-12", mw="9", since="2010", generator="D"),
        _unit("2020-12", "SB", generator="E"), _unit("2020-12", technology="Other", generator="F"),
        _unit("2021-12", mw="NA", since="2010-12")]})
    assert _rows(spark, scratch, "state_fleet_age") == [
        ("TX", 2020, "Nuclear", 2, 40.0, (10 * 30 + 0.5 * 10) / 40), ("TX", 2021, "Nuclear", 1, 0.0, None)]


def test_silent_and_unexpected_months(spark, scratch):
    make_tables(spark, scratch, {
        "generator_snapshots": [_unit("2019-12"), _unit("2020-01"), _unit("2020-02", "OS"), _unit("2020-03", "SB"), _unit("2020-04")],
        "generation_records": [_generation("2019-11", 1, "NG", "4"), _generation("2020-02", 1, "NG", "4"),
                               _generation("2020-02", 1, "ALL", "9"), _generation("2020-03", 1, "NG", "W"),
                               _generation("2020-02", 2, "NG", "1.5")]})
    assert _rows(spark, scratch, "plant_record_mismatches") == [
        (1, "silent", "2019-12", "2020-01", 2, None), (1, "unexpected", "2020-02", "2020-02", 1, 4.0),
        (2, "unexpected", "2020-02", "2020-02", 1, 1.5)]


def test_costs_need_both_tables(spark):
    used = spark.createDataFrame([(1, 10.0, 2.0), (2, 10.0, 2.0), (3, None, 2.0)], "period int, gas double, oil double")
    prices = spark.createDataFrame([(1, 3.0, 7.0), (3, 3.0, 7.0), (4, 3.0, 7.0)], "period int, gas_us double, oil_mmbtu double")
    assert sorted(tuple(r) for r in fossil_fuel_cost_of(used, prices).collect()) == [(1, 30.0, 14.0, 44.0), (3, None, 14.0, None)]


def test_null_and_empty_measures_stay_apart(spark, scratch):
    make_tables(spark, scratch, {
        "generation_records": [_generation(f"2020-0{i}", 1, "NG", v) for i, v in enumerate([None, "", "1,234.5", "12,3.4", "7"], 1)],
        "generator_snapshots": [], "consumption_records": [], "capacity_statements": []})
    assert {r[1]: r[2:] for r in _rows(spark, scratch, "unreadable_measures")} == {
        None: (1, "2020-01", "2020-01"), "": (1, "2020-02", "2020-02"), "9,9.9": (2, "2020-03", "2020-04")}


def test_children_fold_only_into_parents_that_occur(spark):
    rows = spark.createDataFrame([("Solar", 1), ("Solar Thermal", 2), ("Other Biomass", 3), ("Coal", 4)], "source string, n int")
    children = {"Solar Thermal": "Solar", "Other Biomass": "Wood/Waste"}
    assert sorted(tuple(r) for r in fold_children(rows, "source", children).collect()) == [("Coal", 4), ("Solar", 1), ("Solar", 2)]


def test_monthly_capacity_fills_gaps_and_folds_children(spark):
    suffix = " Electric Power Sector, Net Summer Capacity"
    rows = [("Solar" + suffix, 202011, "5"), ("Solar Thermal" + suffix, 202012, "2"), ("Solar" + suffix, 202101, "NA"),
            ("Other Biomass" + suffix, 202012, "9"), ("Wind" + suffix, 202012, "Not Available"), ("Total" + suffix, 202012, "7"),
            ("Solar" + suffix, 202013, "50")]
    table = spark.createDataFrame(rows, "Description string, YYYYMM int, Value string")
    assert sorted(tuple(r) for r in statement_monthly_capacity_of(table).collect()) == [
        (202011, "Solar", 5.0, True), (202012, "Solar", 7.0, True), (202101, "Solar", 7.0, True)]


def test_a_missing_total_is_the_sum_of_its_parts(spark, scratch):
    parts = ["Coal", "Dry natural gas", "Petroleum and other liquids", "Nuclear", "Renewables and other"]

    def records(area, values, activity="1"):
        return [{"period": "2020", "productId": str(i), "productName": p, "activityId": activity, "activityName": "x",
                 "countryRegionId": area, "countryRegionName": area, "countryRegionTypeId": "c", "unit": "QBTU", "value": v}
                for i, (p, v) in enumerate(values.items())]

    make_tables(spark, scratch, {"consumption_records": [
        *records("AA", dict(zip(parts, ["1", "2", "(s)", "3", "4"]))), *records("AA", {"Total energy": "5"}, "2"),
        *records("BB", dict(zip(parts, ["1", "2", "--", "3", "4"]))), *records("BB", {"Total energy": "0"}, "2"),
        *records("CC", {"Total energy": "6"}), *records("CC", {"Total energy": "0"}, "2")]})
    totals = {r[0]: r[3:] for r in _rows(spark, scratch, "energy_self_sufficiency") if r[2] == "Total energy"}
    assert totals == {"AA": (10.0, 5.0, -5.0, 2.0), "BB": (None, 0.0, None, None), "CC": (6.0, 0.0, -6.0, None)}


def test_portfolio_totals_give_the_top_ten(spark):
    folder = os.path.join(data_root(), "sf0.001")
    portfolios = REPORTS["operator_portfolios"](spark, folder).toPandas()
    top = REPORTS["operator_generation_top10"](spark, folder).toPandas()
    for year, rows in top.groupby("year"):
        best = portfolios[portfolios.year == year].total.nlargest(10)
        assert list(best) == pytest.approx(list(rows.sort_values("rank").generation))


def _cells(text):
    """A character-by-character reading: {(line of the record, position): cell}."""
    cells, line, start, at = {}, 1, 1, 0
    while at <= len(text):
        position, began = 0, at
        while True:
            cell = ""
            if text[at:at + 1] == '"':
                at += 1
                while at < len(text) and (text[at] != '"' or text[at + 1:at + 2] == '"'):
                    at += 1 + (text[at] == '"')
                    cell += text[at - 1]
                at += 1
            while at < len(text) and text[at] not in ",\n":
                cell += text[at]
                at += 1
            cells[start, position] = cell
            position += 1
            if text[at:at + 1] != ",":
                break
            at += 1
        if text[began:at] == "":
            del cells[start, 0]
        start += 1 + text[began:at].count("\n")
        at += 1
    return cells


@pytest.mark.parametrize("block", [2, 10_000])
def test_cells_with_line_breaks_come_back_whole(spark, monkeypatch, block):
    monkeypatch.setattr(landed_files, "BLOCK_LINES", block)
    files = {
        "a": 'x,"one\ntwo, ""three""\n\nfour",y\n\nplain,q"uote,\n"",""""\n"a"b"c,\nlast',
        "b": 'never,"closed, it\ngoes on, ""and"" on\nto the end,',
        "c": '"\n\n\n",1\n"",2\n"x\n"",\n"" y"\n3',
        "d": "\n",
    }
    rows = [(name, i, line.encode()) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line binary")
    found = landed_files.record_cells(landed_files.csv_records(lines)).collect()
    assert {(r.file_name, r.line_no, r.position): r.cell for r in found} == {
        (name, *place): cell for name, text in files.items() for place, cell in _cells(text).items()}


def test_cells_of_the_landed_exports(spark):
    lines = landed_files.decoded_lines(spark.read.parquet(os.path.join(data_root(), "sf0.001", "landed_files.parquet")))
    texts = {}
    for r in sorted(lines.collect(), key=lambda r: r.line_no):
        texts.setdefault(r.file_name, []).append(r.text)
    expected = {(name, *place): cell for name, text in texts.items() for place, cell in _cells("\n".join(text)).items()}
    found = REPORTS["landed_csv_cells"](spark, os.path.join(data_root(), "sf0.001")).collect()
    assert {(r.file_name, r.line_no, r.position): r.cell for r in found} == expected and len(found) == len(expected)
