"""Reports on small hand-built tables whose results are worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql.utils import PythonException
from pyspark.errors import SparkRuntimeException

from gridlens.catalog import REPORTS
from gridlens.plans.consumption import annual_series
from tests.conftest import make_tables, ts

MW = "megawatthours"


def _gen(period, plant, code, value, fetched, location="TX"):
    return {"period": period, "plant_id": plant, "location": location, "sectorid": "1",
            "fueltypeid": code, "generation": value, "generation_units": MW, "page_id": 1,
            "fetched_at": ts(fetched)}


def _rows(spark, folder, name):
    return sorted(tuple(r) for r in REPORTS[name](spark, folder).collect())


def test_generation_shares_mapping_junk_and_absent_sources(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _gen("2021-01", 1, "COW", "60", "2021-03-01"),
        _gen("2021-01", 1, "NG", "30", "2021-03-01"),
        _gen("2021-02", 2, "OOG", "10", "2021-04-01"),
        _gen("2021-02", 2, "ALL", "100", "2021-04-01"),
        _gen("2021-02", 3, "SUN", "W", "2021-04-01"),
        _gen("2021-02", 3, "SUN", "W", "2021-04-01"),      # exact repeat
    ]})
    rows = {r[1]: r for r in _rows(spark, scratch, "generation_shares")}
    assert set(rows) == {"Coal", "Hydro", "Gas", "Oil", "Nuclear", "Wind", "Solar", "Wood/Waste",
                         "Geothermal"}
    assert rows["Coal"][2:] == (60.0, 0.6)
    assert rows["Gas"][2:] == (40.0, 0.4)
    assert rows["Solar"][2:] == (0.0, 0.0)
    assert rows["Wind"][2:] == (0.0, 0.0)


def test_source_absent_in_some_years_is_null_absent_everywhere_is_zero(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _gen("2020-05", 1, "COW", "5", "2020-07-01"),
        _gen("2021-05", 1, "COW", "5", "2021-07-01"),
        _gen("2021-05", 2, "SUN", "5", "2021-07-01"),
    ]})
    rows = {(r[0], r[1]): r[2] for r in _rows(spark, scratch, "generation_totals")}
    assert rows[(2020, "Solar")] is None
    assert rows[(2021, "Solar")] == 5.0
    assert rows[(2020, "Wind")] == 0.0 and rows[(2021, "Wind")] == 0.0


def test_latest_landing_wins_even_when_it_is_junk(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _gen("2021-05", 1, "COW", "5", "2021-07-01"),
        _gen("2021-05", 1, "COW", "7", "2022-01-01"),
        _gen("2021-05", 2, "NG", "4", "2021-07-01"),
        _gen("2021-05", 2, "NG", None, "2023-01-01"),
    ]})
    rows = {r[1]: r[2] for r in _rows(spark, scratch, "generation_totals")}
    assert rows["Coal"] == 7.0
    assert rows["Gas"] == 0.0
    landed = {(r.plant_id, r.fueltypeid): r.generation
              for r in REPORTS["land_generation_records"](spark, scratch).collect()}
    assert landed == {(1, "COW"): 7.0, (2, "NG"): None}


def test_zero_year_gives_null_shares(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _gen("2021-05", 1, "COW", "0", "2021-07-01"),
        _gen("2022-05", 1, "COW", "3", "2022-07-01"),
    ]})
    rows = {(r[0], r[1]): r[3] for r in _rows(spark, scratch, "generation_shares")}
    assert rows[(2021, "Coal")] is None
    assert rows[(2022, "Coal")] == 1.0


def _snap(period, plant, gen, tech, mw, fetched, state="TX", old=None):
    return {"period": period, "plant_id": plant, "generator_id": gen, "stateid": state,
            "technology": tech, "energy_source_code": "X", "prime_mover_code": "X", "status": "OP",
            "net_summer_capacity_mw": mw, "net_summer_capacity": old, "operating_year_month": "2000-01",
            "page_id": 1, "fetched_at": ts(fetched)}


def test_capacity_shares_drop_other_and_zero_years(spark, scratch):
    make_tables(spark, scratch, {"generator_snapshots": [
        _snap("2020-12", 1, "A", "Conventional Steam Coal", "30", "2021-01-05"),
        _snap("2020-12", 1, "B", "Natural Gas Steam Turbine", None, "2021-01-05", old="10"),
        _snap("2020-12", 1, "C", "Landfill Gas", "60", "2021-01-05"),
        _snap("2020-11", 1, "D", "Nuclear", "500", "2021-01-05"),       # not a December
        _snap("2021-12", 1, "A", "Conventional Steam Coal", "NA", "2022-01-05"),
        _snap("2021-12", 1, "A", "Geothermal ", "9", "2022-01-01"),    # older landing loses
    ]})
    rows = {(r[0], r[1]): r[2] for r in _rows(spark, scratch, "capacity_shares")}
    assert {y for y, _ in rows} == {2020}
    assert rows[(2020, "Coal")] == 0.75 and rows[(2020, "Gas")] == 0.25
    assert rows[(2020, "Nuclear")] == 0.0
    gw = {(r[0], r[1]): r[2] for r in _rows(spark, scratch, "capacity_gw")}
    assert gw == {(2020, "Coal"): 0.03, (2021, "Coal"): 0.0, (2020, "Gas"): 0.01, (2021, "Gas"): None}


def test_generator_uprates_skip_unknown_months_and_old_landings(spark, scratch):
    make_tables(spark, scratch, {"generator_snapshots": [
        _snap("2020-01", 1, "A", "Nuclear", "100", "2020-02-01"),
        _snap("2020-02", 1, "A", "Nuclear", "100", "2020-03-01"),
        _snap("2020-03", 1, "A", "Nuclear", "NA", "2020-04-01"),        # unknown month is skipped
        _snap("2020-04", 1, "A", "Nuclear", "120", "2020-05-01"),
        _snap("2020-05", 1, "A", "Nuclear", "90", "2020-06-01"),       # superseded below
        _snap("2020-05", 1, "A", "Nuclear", "120", "2020-07-01"),
        _snap("2020-05", 1, "A", "Nuclear", "120", "2020-07-01"),      # exact repeat
        _snap("2020-06", 1, "B", "Nuclear", None, "2020-07-01", old="5"),
        _snap("2020-07", 1, "B", "Nuclear", "4.5", "2020-08-01"),
    ]})
    rows = _rows(spark, scratch, "generator_uprates")
    assert rows == [(1, "A", "2020-04", "2020-02", 100.0, 120.0, 20.0),
                    (1, "B", "2020-07", "2020-06", 5.0, 4.5, -0.5)]


def test_plant_generation_mix_per_plant_and_zero_year(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _gen("2021-01", 1, "COW", "30", "2021-03-01"),
        _gen("2021-02", 1, "NG", "10", "2021-03-01"),
        _gen("2021-02", 1, "OOG", "50", "2021-03-01"),
        _gen("2021-02", 1, "ALL", "90", "2021-03-01"),                  # published total, not a source
        _gen("2021-03", 2, "SUN", "0", "2021-04-01"),
        _gen("2022-03", 2, "SUN", "W", "2022-04-01"),
    ]})
    rows = {(r[0], r[1], r[2]): r[3:] for r in _rows(spark, scratch, "plant_generation_mix")}
    assert rows == {(1, 2021, "Coal"): (30.0, 1 / 3), (1, 2021, "Gas"): (60.0, 2 / 3),
                    (2, 2021, "Solar"): (0.0, None), (2, 2022, "Solar"): (0.0, None)}


def test_renewable_growth_needs_the_calendar_year_before(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _gen("2020-06", 1, "WND", "10", "2020-08-01", location="TX"),
        _gen("2021-06", 1, "WND", "25", "2021-08-01", location="TX"),
        _gen("2021-07", 1, "SUN", "5", "2021-08-01", location="TX"),
        _gen("2020-06", 2, "SUN", "1", "2020-08-01", location="CA"),
        _gen("2021-06", 2, "SUN", "21", "2021-08-01", location="CA"),
        _gen("2019-06", 3, "COW", "50", "2019-08-01", location="WV"),   # no wind or solar: 0
        _gen("2021-06", 3, "COW", "50", "2021-08-01", location="WV"),   # 2020 missing: no increase
        _gen("2020-06", 4, "COW", "9", "2020-08-01", location="OH"),
        _gen("2021-06", 4, "WND", "NA", "2021-08-01", location="OH"),   # not a number: 0
    ]})
    rows = _rows(spark, scratch, "state_renewable_growth_top10")
    # CA and TX both grew by 20; the tie goes to the state name.
    assert rows == [(2021, 1, "CA", 21.0, 1.0, 20.0), (2021, 2, "TX", 30.0, 10.0, 20.0),
                    (2021, 3, "OH", 0.0, 0.0, 0.0)]


def test_primary_source_switch_skips_years_without_generation(spark, scratch):
    make_tables(spark, scratch, {"generation_records": [
        _gen("2019-01", 1, "COW", "80", "2019-03-01"),
        _gen("2019-01", 1, "NG", "20", "2019-03-01"),
        _gen("2020-01", 1, "COW", "30", "2020-03-01"),
        _gen("2020-01", 1, "NG", "60", "2020-03-01"),
        _gen("2020-02", 1, "OOG", "10", "2020-03-01"),      # gas too: 70 of 100
        _gen("2021-01", 1, "COW", "0", "2021-03-01"),       # no positive generation: skipped
        _gen("2022-01", 1, "NG", "5", "2022-03-01"),        # still gas: no switch
        _gen("2023-01", 1, "SUN", "5", "2023-03-01"),
        _gen("2023-01", 1, "NUC", "5", "2023-03-01"),       # tie goes to the first name
        _gen("2020-01", 2, "WND", "5", "2020-03-01"),
    ]})
    rows = _rows(spark, scratch, "plant_primary_source_switches")
    assert rows == [(1, 2020, 2019, "Coal", "Gas", 0.7), (1, 2023, 2022, "Gas", "Nuclear", 0.5)]


def test_authority_generation_shares_registry_plants_and_null_authority(spark, scratch):
    make_tables(spark, scratch, {
        "generation_records": [
            _gen("2021-01", 1, "COW", "30", "2021-03-01"),
            _gen("2021-01", 2, "WND", "10", "2021-03-01"),
            _gen("2021-01", 3, "SUN", "4", "2021-03-01"),
            _gen("2021-01", 9, "NUC", "500", "2021-03-01"),      # plant not in the registry
        ],
        "plants": [
            {"plant_id": 1, "balancing_authority": "ERCO"},
            {"plant_id": 2, "balancing_authority": "ERCO"},
            {"plant_id": 3, "balancing_authority": None},
        ]})
    rows = {(r[0], r[2]): tuple(r[3:])
            for r in REPORTS["authority_generation_shares"](spark, scratch).collect() if r[3] != 0.0}
    assert rows == {("ERCO", "Coal"): (30.0, 0.75), ("ERCO", "Wind"): (10.0, 0.25),
                    (None, "Solar"): (4.0, 1.0)}


def test_state_capacity_factor_counts_days_of_each_month(spark, scratch):
    make_tables(spark, scratch, {
        "generation_records": [
            _gen("2020-02", 1, "NUC", "696", "2020-03-01", location="TX"),
            _gen("2020-02", 2, "SUN", "10", "2020-03-01", location="CA"),
        ],
        "generator_snapshots": [
            _snap("2020-02", 1, "A", "Nuclear", "1", "2020-03-01", state="TX"),
            _snap("2020-03", 1, "A", "Nuclear", "1", "2020-04-01", state="TX"),
            _snap("2020-02", 3, "A", "Onshore Wind Turbine", "1", "2020-03-01", state="CA"),
        ]})
    rows = _rows(spark, scratch, "state_capacity_factor")
    # 2020 is a leap year: 29 + 31 days of 1 MW are 1440 MWh; California has no solar capacity.
    assert rows == [("TX", 2020, "Nuclear", 696.0, 1440.0, 696.0 / 1440.0)]


def _statement(yyyymm, description, value, msn="M1"):
    return {"MSN": msn, "YYYYMM": yyyymm, "Value": value, "Column_Order": 1,
            "Description": description, "Unit": "Million Kilowatts"}


SUFFIX = " Electric Power Sector, Net Summer Capacity"


def test_year_end_figure_is_last_non_null_and_month_13_wins(spark, scratch):
    rows = [
        _statement(202011, "Coal" + SUFFIX, "5", "C"),
        _statement(202012, "Coal" + SUFFIX, "junk", "C"),
        _statement(202011, "Wood" + SUFFIX, "2", "W"),
        _statement(202012, "Waste" + SUFFIX, "3", "X"),
        _statement(202012, "Geothermal" + SUFFIX + " ", "1", "G"),
        _statement(202012, "Total Electric Power Sector, Net Summer Capacity", "11", "T"),
        _statement(202012, "Solar" + SUFFIX, "Not Available", "S"),
    ]
    make_tables(spark, scratch, {"capacity_statements": rows})
    shares = {r[1]: r[2] for r in _rows(spark, scratch, "year_end_capacity_shares")}
    assert shares == pytest.approx({"Coal": 5 / 11, "Wood/Waste": 5 / 11, "Geothermal": 1 / 11})
    make_tables(spark, scratch, {"capacity_statements": rows + [_statement(202013, "Coal" + SUFFIX, "7", "C")]})
    shares = {r[1]: r[2] for r in _rows(spark, scratch, "year_end_capacity_shares")}
    assert shares["Coal"] == pytest.approx(7 / 13)
    check = _rows(spark, scratch, "statement_total_check")
    assert check == [(202012, 11.0, 4.0, 7.0, "FAILURE")]


def test_annual_series_fills_gap_years_with_zero(spark):
    df = spark.createDataFrame(
        [("M", "2019-01", "1000"), ("M", "2019-02", None), ("M", "2021-06", "500")],
        "msn string, period string, value string")
    got = sorted((r.year, r.value / 1000) for r in annual_series(df).collect())
    assert got == [(2019, 1.0), (2020, 0.0), (2021, 0.5)]


def _country(country, year, iso="XYZ", **values):
    row = {"country": country, "year": year, "iso_code": iso}
    row.update({f"{k}_electricity": v for k, v in values.items()})
    return row


def test_world_all_null_year_dropped_from_shares_kept_in_twh(spark, scratch):
    make_tables(spark, scratch, {"country_energy": [
        _country("World", 1990, None, coal=2.0, gas=2.0),
        _country("World", 1991, None),
        _country("World", 1980, None, coal=5.0),
    ]})
    shares = _rows(spark, scratch, "world_generation_shares")
    assert {r[0] for r in shares} == {1990}
    twh = _rows(spark, scratch, "world_generation_twh")
    assert sorted({r[1] for r in twh}) == ["Coal", "Gas"]
    assert (1991, "Coal", 0.0) in twh


def _line(name, no, text, encoding="utf-8"):
    return {"file_name": name, "line_no": no, "line": bytearray(text.encode(encoding))}


def test_latest_mix_exclusions_are_exact_and_segments(spark, scratch):
    name = "world/world_generation_by_source.csv"
    lines = [" Electricity generation in World ,Value , YEAR", "Coal,60,2020", "Gas,37,2020",
             "Tide,3,2020", "tide,50,2020", "Coal,1,2019"]
    make_tables(spark, scratch, {"landed_files": [_line(name, i + 1, t) for i, t in enumerate(lines)]})
    rows = sorted(REPORTS["latest_generation_mix"](spark, scratch).collect(), key=lambda r: -r.pct)
    assert [(r.source, r.pct, r.seg_left, r.seg_mid, r.labelled) for r in rows] == [
        ("Coal", 60.0, 0.0, 30.0, True), ("Gas", 37.0, 60.0, 78.5, True),
        ("Tide", 3.0, 97.0, 98.5, False)]
    assert sorted(tuple(r) for r in REPORTS["mix_labels"](spark, scratch).collect()) == [
        ("Coal", "Coal: 60.0%"), ("Gas", "Gas: 37.0%")]


def test_cp1252_file_is_decoded_as_a_whole(spark, scratch):
    name = "regional/draft.csv"
    make_tables(spark, scratch, {"landed_files": [
        _line(name, 1, "Plain title"), _line(name, 2, "Café –", "cp1252")]})
    rows = sorted(tuple(r) for r in REPORTS["decode_landed_text"](spark, scratch).collect())
    assert rows == [(name, 1, "Plain title"), (name, 2, "Café –")]


def _response(rid, route, params, fetched, status, body):
    return {"response_id": rid, "route": route, "request_params": params, "request_offset": 0,
            "fetched_at": ts(fetched), "http_status": status, "body": body}


FACETS = "international/facet/productId"
DATA = "total-energy/data"


def test_first_catalog_match_wins(spark, scratch):
    body = '{"response": {"facets": [{"id": "9", "name": "Coal coke"}, {"id": "7", "name": "Coal"}]}}'
    make_tables(spark, scratch, {"api_responses": [_response(1, FACETS, "{}", "2025-01-01", 200, body)]})
    assert _rows(spark, scratch, "resolve_product_ids") == [("Coal", "9", "Coal coke", 0)]


def test_pages_retries_errors_and_empty_pages(spark, scratch):
    rec = '{"period": "%s", "msn": "CLTCBUS", "value": %s}'

    def page(v, period="2020-01"):
        return '{"response": {"data": [' + (rec % (period, v)) + ']}}'

    make_tables(spark, scratch, {"api_responses": [
        _response(1, DATA, "p0", "2025-01-01T10:00:00", 200, page('"1.5"')),
        _response(2, DATA, "p0", "2025-01-01T10:00:05", 200, page('"2.5"')),   # retry wins
        _response(3, DATA, "p1", "2025-01-01T10:00:06", 429, '{"error": "rate limit"}'),
        _response(4, DATA, "p2", "2025-01-01T10:00:07", 200, '{"response": {"data": []}}'),
        _response(5, DATA, "p3", "2025-01-01T10:00:08", 200, '{"unexpected": 1}'),
        _response(6, DATA, "p4", "2025-01-01T10:00:09", 200, page("3", "2020-02")),  # a JSON number
    ]})
    rows = _rows(spark, scratch, "parse_api_pages")
    assert [(r[0], r[1], r[5]) for r in rows] == [(2, 0, "2.5"), (6, 0, "3")]
    assert rows[0][6] is None
    rejected = {r.response_id: r.reason for r in REPORTS["rejected_api_pages"](spark, scratch).collect()}
    assert rejected == {1: "superseded by a later landing", 3: "http status 429",
                        5: "no response.data array"}
    monthly = [(r[0].isoformat(), r[1], r[2]) for r in _rows(spark, scratch, "monthly_fossil_consumption")]
    assert monthly == [("2020-01-01", 2.5, None), ("2020-02-01", 3.0, None)]


def test_duplicate_month_is_an_error(spark, scratch):
    body = ('{"response": {"data": [{"period": "2020-01", "msn": "CLTCBUS", "value": "1"},'
            ' {"period": "2020-01", "msn": "CLTCBUS", "value": "2"}]}}')
    make_tables(spark, scratch, {"api_responses": [_response(1, DATA, "p", "2025-01-01", 200, body)]})
    with pytest.raises((SparkRuntimeException, PythonException, Exception), match="duplicate"):
        REPORTS["monthly_fossil_consumption"](spark, scratch).collect()


def test_duplicate_capacity_series_row_is_an_error(spark, scratch):
    row = {"entity": "World", "date": 2020, "series": "Coal", "is_aggregate_series": False,
           "capacity_gw": 1.0, "capacity_share_pct": 50.0}
    make_tables(spark, scratch, {"capacity_series": [row, dict(row, capacity_gw=2.0)]})
    with pytest.raises(Exception, match="duplicate"):
        REPORTS["world_capacity_gw"](spark, scratch).collect()
