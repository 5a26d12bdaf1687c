"""Landed text files wider than today's, and a roll-up that doesn't agree with its detail."""

from __future__ import annotations

import pytest

from gridlens.plans.consumption import rollup_check_of
from gridlens.plans.landed import historical_shares_of
from gridlens.plans.regional import regional_cells
from gridlens.sources.landed_files import csv_cells


def _file(spark, name, lines):
    rows = [(name, i, line.encode()) for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line binary")


def test_cells_of_quoted_and_blank_values(spark):
    line = 'a,"1,234.5",,"say ""hi""",  b ,'
    rows = spark.createDataFrame([(line,)], "line string").select(csv_cells("line")).first()
    assert rows[0] == ["a", "1,234.5", None, 'say "hi"', "  b ", None]


def test_every_source_of_a_wide_history_is_read(spark):
    names = [f"Source {i}" for i in range(20)]
    lines = _file(spark, "h.csv", ["notes", ",".join(["Year", *names]), ",".join(["2000", *["5"] * 20])])
    rows = historical_shares_of(lines, "h.csv", preamble_lines=1).collect()
    assert {r.source for r in rows} == set(names)
    assert max(r.upper for r in rows) == 100


def test_every_year_of_a_wide_cross_tab_is_read_and_a_missing_one_is_an_error(spark):
    years = list(range(2008, 2025))
    lines = _file(spark, "r.csv", ["title", ",".join(["Region", "Fuel Type", *map(str, years)]),
                                   ",".join(["California", "Wind", *["7"] * len(years)])])
    rows = regional_cells(lines, "r.csv", years).collect()
    assert {r.year: r.gwh for r in rows} == dict.fromkeys(years, 7.0)
    with pytest.raises(Exception, match="no column '2025'"):
        regional_cells(lines, "r.csv", [*years, 2025]).collect()


def test_a_wrong_roll_up_fails(spark):
    records = spark.createDataFrame([("A", "2001-01", "1000"), ("A", "2001-02", "500"), ("A", "2002-01", "1000")],
                                    "msn string, period string, value string")
    annual = spark.createDataFrame([("A", 2001, 1.5), ("A", 2002, 3.0), ("A", 2003, 0.0)],
                                   "msn string, year int, quad_btu double")
    rows = {r.year: r.status for r in rollup_check_of(annual, records).collect()}
    assert rows == {2001: "SUCCESS", 2002: "FAILURE", 2003: "SKIPPED"}
