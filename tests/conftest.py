"""Shared fixtures: one local Spark session, the test data folder, DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR, no default)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (SparkSession.builder.master("local[4]")
               .appName("gridlens-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlens-test-ckpt-"))
    yield session


@pytest.fixture
def scratch() -> str:
    return tempfile.mkdtemp(prefix="gridlens-test-")


def normalize(value):
    """Values from Spark and DuckDB in one comparable form."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "item") and not isinstance(value, (str, bytes)):
        return value.item()
    return value


def _key(row):
    return tuple((v is None, "" if v is None else (round(v, 6) if isinstance(v, float) else v))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-9,
                     abs_tol: float = 1e-9) -> None:
    """Same multiset of rows; floats equal within a tolerance."""
    actual = sorted((tuple(normalize(v) for v in r) for r in actual), key=_key)
    expected = sorted((tuple(normalize(v) for v in r) for r in expected), key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None or x is y, (a, e)
                if x is not None:
                    assert math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), (a, e)
            else:
                assert x == y, (a, e)


def make_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write small hand-built landed tables as ``<folder>/<name>.parquet`` with their declared schemas.

    Columns left out of a row are null.
    """
    from gridlens.sources.schemas import SCHEMAS

    for name, rows in tables.items():
        schema = SCHEMAS[name]
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        (spark.createDataFrame(data, schema).coalesce(1)
              .write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet")))
    return folder


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)
