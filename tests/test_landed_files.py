"""Landed-text reports against a plain-Python reading of the same lines.

The expected values use Python's own codecs and csv module on the raw bytes,
one file at a time, so they check the Spark decoding, CSV splitting and
column addressing independently.
"""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridlens.catalog import REPORTS
from tests.conftest import assert_same_rows, data_root

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
DATA_SETS = ["sf0.01", "odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no data set {name}")
    return path


def _number(text):
    return float(text) if text is not None and NUMBER.fullmatch(text) else None


def _decode_file(lines: list[bytes]) -> list[str]:
    try:
        return [b.decode("utf-8") for b in lines]
    except UnicodeDecodeError:
        out = []
        for b in lines:
            out.append("".join(bytes([x]).decode("cp1252") if x not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)
                               else chr(x) for x in b))
        return out


def landed(data_dir):
    table = pq.read_table(os.path.join(data_dir, "landed_files.parquet")).to_pylist()
    files = defaultdict(list)
    for row in table:
        files[row["file_name"]].append((row["line_no"], row["line"]))
    decoded = {}
    for name, rows in files.items():
        rows.sort()
        texts = _decode_file([r[1] for r in rows])
        decoded[name] = [(no, t) for (no, _), t in zip(rows, texts)]
    return decoded


def _cells(text):
    row = next(csv.reader([text]))
    return [c if c != "" else None for c in row]


def _strip(s):
    return None if s is None else s.strip()


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_decode_landed_text(spark, data_set):
    data_dir = _folder(data_set)
    expected = [(f, no, t) for f, rows in landed(data_dir).items() for no, t in rows]
    actual = [tuple(r) for r in REPORTS["decode_landed_text"](spark, data_dir).collect()]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_fuel_prices(spark, data_set):
    data_dir = _folder(data_set)
    rows = landed(data_dir).get("prices/commodity_prices_monthly.csv", [])
    expected = []
    for no, text in rows:
        if no <= 7 or not text.strip():
            continue
        cells = _cells(text) + [None] * 10
        m = re.fullmatch(r"([0-9]{4})M([0-9]{2})", cells[0] or "")
        if not m or not 1 <= int(m.group(2)) <= 12:
            continue
        oil = _number(cells[1])
        expected.append((dt.date(int(m.group(1)), int(m.group(2)), 1), oil, _number(cells[7]),
                         _number(cells[8]), None if oil is None else oil / 5.8))
    actual = [tuple(r) for r in REPORTS["fuel_prices"](spark, data_dir).collect()]
    assert_same_rows(actual, expected)



@pytest.mark.parametrize("data_set", DATA_SETS)
def test_landed_file_encodings(spark, data_set):
    data_dir = _folder(data_set)
    table = pq.read_table(os.path.join(data_dir, "landed_files.parquet")).to_pylist()
    files = defaultdict(list)
    for row in table:
        files[row["file_name"]].append(row["line"])
    expected = []
    for name, lines in files.items():
        try:
            for b in lines:
                b.decode("utf-8")
            encoding = "UTF-8"
        except UnicodeDecodeError:
            encoding = "windows-1252"
        expected.append((name, encoding, len(lines)))
    actual = [tuple(r) for r in REPORTS["landed_file_encodings"](spark, data_dir).collect()]
    assert_same_rows(actual, expected)

def _regional(data_dir):
    rows = landed(data_dir)["regional/system_generation_2012_2024.csv"]
    header = [_strip(h) for h in _cells(rows[1][1])]
    out = []
    for no, text in rows[2:]:
        if not text.strip():
            continue
        cells = _cells(text) + [None] * 20
        rec = dict(zip(header, cells))
        region, fuel = _strip(rec.get("Region")), _strip(rec.get("Fuel Type"))
        for y in range(2012, 2025):
            raw = rec.get(str(y))
            v = _number(raw.replace(",", "")) if raw is not None else None
            out.append((region, fuel, y, 0.0 if v is None else v))
    return out


FUELS = ["Coal", "Oil", "Oil/Other", "Other (Waste Heat / Petroleum Coke)", "Unspecified",
         "Unspecified Imports", "Natural Gas", "Nuclear", "Biomass", "Geothermal", "Large Hydro",
         "Small Hydro", "Solar", "Wind"]


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name,regions,drop_totals", [
    ("in_state_generation", ["California"], True),
    ("imported_generation", ["Northwest", "Southwest"], True),
    ("system_generation", ["Total"], False),
])
def test_regional_generation(spark, data_set, name, regions, drop_totals):
    data_dir = _folder(data_set)
    sums = defaultdict(float)
    for region, fuel, year, v in _regional(data_dir):
        if region in regions and fuel in FUELS and not (drop_totals and "Total" in fuel):
            sums[(year, fuel)] += v
    expected = [(y, f, v) for (y, f), v in sums.items()]
    actual = [tuple(r) for r in REPORTS[name](spark, data_dir).collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_regional_import_share(spark, data_set):
    data_dir = _folder(data_set)
    imported, system = defaultdict(float), {}
    for region, fuel, year, v in _regional(data_dir):
        if fuel not in FUELS:
            continue
        if region in ("Northwest", "Southwest"):
            imported[(year, fuel)] += v
        elif region == "Total":
            system[(year, fuel)] = system.get((year, fuel), 0.0) + v
    expected = []
    for key in set(imported) | set(system):
        imp, sysv = imported.get(key, 0.0), system.get(key)
        expected.append((*key, imp, sysv, imp / sysv if sysv else None))
    actual = [tuple(r) for r in REPORTS["regional_import_share"](spark, data_dir).collect()]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_regional_subtotal_check(spark, data_set):
    data_dir = _folder(data_set)
    cells = _regional(data_dir)
    years = sorted({y for _, _, y, _ in cells})
    expected = []
    for region in ["California", "Northwest", "Southwest"]:
        for y in years:
            pub = [v for r, f, yy, v in cells if r == region and yy == y and f == f"{region} Total"]
            det = sum(v for r, f, yy, v in cells if r == region and yy == y and "Total" not in (f or ""))
            published = pub[0] if pub else None
            diff = None if published is None else published - det
            status = "SKIPPED" if published is None else ("SUCCESS" if abs(diff) < 1e-4 else "FAILURE")
            expected.append((region, y, published, float(det), diff, status))
    actual = [tuple(r) for r in REPORTS["regional_subtotal_check"](spark, data_dir).collect()]
    assert_same_rows(actual, expected)


def _history(data_dir):
    rows = landed(data_dir)["history/us_generation_shares_1920_2021.csv"]
    header = [_strip(h) for h in _cells(rows[19][1])]
    out = []
    for no, text in rows[20:]:
        if not text.strip():
            continue
        cells = _cells(text) + [None] * 20
        year = int(cells[0])
        lower = 0.0
        for pos, source in enumerate(header[1:], start=1):
            share = _number(cells[pos])
            upper = lower + (share or 0.0)
            out.append((year, source, share, lower, upper))
            lower = upper
    return out


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_historical_shares_and_ranking(spark, data_set):
    data_dir = _folder(data_set)
    expected = _history(data_dir)
    actual = [tuple(r) for r in REPORTS["historical_shares"](spark, data_dir).collect()]
    assert_same_rows(actual, expected)
    year_rows = [(y, s, sh) for y, s, sh, _, _ in expected if y == 2021]
    ranked = sorted(year_rows, key=lambda r: (r[2] is None, -(r[2] or 0), r[1]))
    expected_rank = [(y, s, sh, i) for i, (y, s, sh) in enumerate(ranked, start=1)]
    actual_rank = [tuple(r) for r in REPORTS["historical_mix_ranking"](spark, data_dir).collect()]
    assert_same_rows(actual_rank, expected_rank)


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_latest_generation_mix_and_labels(spark, data_set):
    data_dir = _folder(data_set)
    rows = landed(data_dir)["world/world_generation_by_source.csv"]
    header = [_strip(h).lower() for h in _cells(rows[0][1]) if h is not None]
    recs = []
    for no, text in rows[1:]:
        if not text.strip():
            continue
        rec = dict(zip(header, _cells(text)))
        recs.append((rec["electricity generation in world"], _number(rec["value"]), int(rec["year"])))
    latest = max(y for _, _, y in recs)
    per = defaultdict(float)
    for s, v, y in recs:
        if y == latest and s not in ("tide", "other sources", "solar thermal") and s is not None:
            per[s] += v or 0.0
    total = sum(per.values())
    ordered = sorted(((100.0 * v / total, s) for s, v in per.items()), key=lambda r: (-r[0], r[1]))
    expected, left = [], 0.0
    for pct, s in ordered:
        expected.append((latest, s, pct, left, left + pct / 2, pct > 3))
        left += pct
    actual = [tuple(r) for r in REPORTS["latest_generation_mix"](spark, data_dir).collect()]
    assert_same_rows(actual, expected)
    labels = [tuple(r) for r in REPORTS["mix_labels"](spark, data_dir).collect()]
    assert sorted(s for s, _ in labels) == sorted(s for _, s, _, _, _, lab in expected if lab)
    for source, label in labels:
        assert re.fullmatch(re.escape(source) + r": [0-9]+\.[0-9]%", label), label
