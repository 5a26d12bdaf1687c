"""Each report against its SQL statement, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from gridlens.catalog import REPORTS
from gridlens.plans import report_sql, report_sql_names
from gridlens.sources.schemas import SCHEMAS
from tests.conftest import assert_same_rows, data_root

DATA_SETS = ["sf0.01", "odd"]


def _folder(name: str) -> str:
    root = data_root()
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no data set {name} under {root}")
    return path


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in SCHEMAS:
        path = os.path.join(data_dir, f"{table}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("name", report_sql_names())
def test_report_matches_sql(spark, name, data_set):
    data_dir = _folder(data_set)
    df = REPORTS[name](spark, data_dir)
    actual = [tuple(r) for r in df.collect()]
    expected = duckdb_rows(data_dir, report_sql(name))
    assert_same_rows(actual, expected)
