"""Table operators on small hand-built frames."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from gridlens.operators.categories import complete_categories, first_match
from gridlens.operators.landing import latest_per_key
from gridlens.operators.mix import ordinal_of, share_of_total, stack_bands, top_k
from gridlens.operators.reshape import (
    pivot_unique,
    pivot_sum,
    resolve_column,
    select_present,
    unpivot_columns,
)
from gridlens.sources.sinks import write_wide_csv
from gridlens.sources.tables import read_csv_table


def test_complete_categories_fill_rules(spark):
    totals = spark.createDataFrame([("k", 2020, "A", 1.0), ("k", 2021, "A", 2.0), ("k", 2021, "B", 3.0),
                                    ("j", 2021, "B", 4.0)], "key string, year int, cat string, v double")
    cats = ["A", "B", "C"]

    def run(fill):
        out = complete_categories(totals, ["key"], "year", "cat", "v", cats, fill)
        return {(r.key, r.year, r.cat): r.v for r in out.collect()}

    absent = run("absent")
    assert absent[("k", 2020, "B")] is None and absent[("k", 2020, "C")] == 0.0
    assert absent[("j", 2021, "A")] == 0.0
    assert run("all")[("k", 2020, "B")] == 0.0
    assert run("none")[("k", 2020, "C")] is None
    present = run("present")
    assert ("k", 2020, "C") not in present and ("j", 2021, "A") not in present
    assert present[("k", 2020, "B")] is None


def test_share_of_total_and_bands(spark):
    df = spark.createDataFrame([(1, "Coal", 60.0), (1, "Gas", 37.0), (1, "Wind", None), (1, "Solar", 3.0),
                                (2, "Coal", 0.0)], "year int, source string, v double")
    shares = share_of_total(df, ["year"], "v")
    bands = stack_bands(shares, ["year"], ordinal_of("source", ["Coal", "Gas", "Wind", "Solar"]), "share")
    got = {(r.year, r.source): (r.share, r.lower, r.upper) for r in bands.collect()}
    assert got[(1, "Coal")] == (0.6, 0.0, 0.6)
    assert got[(1, "Wind")][0] is None and got[(1, "Wind")][1] == got[(1, "Wind")][2] == pytest.approx(0.97)
    assert got[(1, "Solar")][2] == pytest.approx(1.0)
    assert got[(2, "Coal")] == (None, 0.0, 0.0)


def test_top_k_two_phase_matches_a_plain_sort(spark):
    rows = [(g, f"n{i:03d}", float((i * 37) % 101)) for g in ("a", "b") for i in range(300)]
    rows += [("c", "x", 1.0)]
    df = spark.createDataFrame(rows, "g string, name string, v double")
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("name").asc()], 10, buckets=8, bucket_by=["name"])
    got = sorted((r.g, r.rank, r.name) for r in got.collect())
    expected = []
    for g in ("a", "b", "c"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expected += [(g, i, r[1]) for i, r in enumerate(ordered, start=1)]
    assert got == sorted(expected)


def test_latest_per_key_keeps_the_latest_landing_of_each_key(spark):
    df = spark.createDataFrame([(1, "a", 1, "x"), (1, "a", 3, None), (1, "a", 2, "y"), (2, "a", 1, "z")],
                               "k int, j string, t int, v string")
    got = sorted(tuple(r) for r in latest_per_key(df, ["k", "j"], "t", ["v", "t"]).collect())
    assert got == [(1, "a", None, 3), (2, "a", "z", 1)]


def test_latest_per_key_with_one_hot_key_matches_a_plain_scan(spark):
    # One key holds most rows: thousands of copies of one landing plus a later revision,
    # spread over many input partitions, beside ordinary keys.
    rows = [(0, 1, "old")] * 6000 + [(0, 2, "new")] * 5 + [(k, k % 3, f"v{k}") for k in range(1, 400)]
    df = spark.createDataFrame(rows, "k int, t int, v string").repartition(16)
    got = sorted(tuple(r) for r in latest_per_key(df, ["k"], "t", ["t", "v"]).collect())
    best = {}
    for k, t, v in rows:
        if k not in best or t > best[k][0]:
            best[k] = (t, v)
    assert got == sorted((k, t, v) for k, (t, v) in best.items())


def test_first_match_by_position(spark):
    catalog = spark.createDataFrame([(0, "9", "Coal coke"), (1, "7", "Coal"), (2, "5", "Dry natural gas")],
                                    "position int, id string, name string")
    got = sorted(tuple(r) for r in first_match(catalog, ["Coal", "Natural gas", "Peat"]).collect())
    assert got == [("Coal", "9", "Coal coke", 0), ("Natural gas", "5", "Dry natural gas", 2)]


def test_unpivot_and_pivot_round_trip(spark):
    wide = spark.createDataFrame([(2020, 1.0, None), (2021, 2.0, 3.0)], "year int, a double, b double")
    long = unpivot_columns(wide, ["year"], {"a": "A", "b": "B"}, "source", "value")
    assert long.count() == 4
    expected = {r.year: tuple(r) for r in wide.collect()}
    back = pivot_unique(long, ["year"], "source", "value", {"A": "a", "B": "b"}, "cell")
    assert {r.year: tuple(r) for r in back.collect()} == expected
    sums = pivot_sum(long.unionByName(long), ["year"], "source", "value", {"A": "a", "B": "b"})
    assert {tuple(r) for r in sums.collect()} == {(2020, 2.0, None), (2021, 4.0, 6.0)}


def test_select_present_and_resolve_column(spark):
    df = spark.createDataFrame([(1, 2.0)], "id int, `net-summer-capacity` double")
    assert select_present(df, {"net-summer-capacity-mw": "mw", "net-summer-capacity": "mw_old"},
                          keep=["id"]).columns == ["id", "mw_old"]
    assert resolve_column(df, ["net-summer-capacity-mw", "net-summer-capacity"]) == "net-summer-capacity"
    with pytest.raises(ValueError):
        resolve_column(df, ["technology"])


def test_csv_table_binds_by_trimmed_header(spark, scratch):
    path = os.path.join(scratch, "export.csv")
    with open(path, "w") as f:
        f.write(" Electricity generation in world ,Value , year\nCoal,4640086,1990\nOil,n/a,1990\n")
    df = read_csv_table(spark, path, {"Value": "double", "year": "int",
                                      "Electricity generation in world": "string"})
    got = {r["Electricity generation in world"]: (r.Value, r.year) for r in df.collect()}
    assert got == {"Coal": (4640086.0, 1990), "Oil": (None, 1990)}


def test_wide_csv_has_header_and_ascending_years(spark, scratch):
    df = spark.createDataFrame([(2021, 0.5, 0.5), (2020, 1.0, 0.0)], "year int, Coal double, `Other Renewables` double")
    out = write_wide_csv(df, os.path.join(scratch, "wide"), "year", ["Coal", "Other Renewables"])
    text = "".join(open(os.path.join(out, f)).read() for f in sorted(os.listdir(out)) if f.endswith(".csv"))
    lines = text.strip().splitlines()
    assert lines[0] == "year,Coal,Other Renewables"
    assert [line.split(",")[0] for line in lines[1:]] == ["2020", "2021"]
