"""Physical plans: no Python in the hot path, filters and column pruning at the scan."""

from __future__ import annotations

import os

import pytest

from gridlens.catalog import REPORTS
from gridlens.plans.fleet import generator_history_of
from gridlens.sources.tables import read_table
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", sorted(n for n in REPORTS if not n.startswith(("land_", "stream_"))))
def test_no_python_evaluation(spark, small, name):
    plan = _plan(REPORTS[name](spark, small))
    assert not any(node in plan for node in PYTHON_NODES), name


def test_generation_scan_is_pruned_and_filtered(spark, small):
    plan = _plan(REPORTS["generation_totals"](spark, small))
    assert "PushedFilters: [In(fueltypeid" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<period:string,plant_id:bigint,fueltypeid:string,generation:string,fetched_at:timestamp>" in scan


def test_capacity_scan_reads_only_needed_columns(spark, small):
    plan = _plan(REPORTS["capacity_shares"](spark, small))
    for line in plan.splitlines():
        if "FileScan parquet" in line and "generator_snapshots" in line:
            assert "status" not in line.split("ReadSchema:")[1]
            assert "page_id" not in line.split("ReadSchema:")[1]


def test_dictionary_lookup_needs_no_join(spark, small):
    plan = _plan(REPORTS["generation_shares"](spark, small))
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_plant_reports_aggregate_before_joining(spark, small):
    plan = REPORTS["generation_by_plant_kind"](spark, small)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    assert join_at >= 0
    assert "Aggregate" in plan[join_at:], "records are summed per plant before the join"


def test_generator_history_sorts_monthly_records_once(spark, small):
    plan = _plan(generator_history_of(read_table(spark, small, "generator_snapshots")))
    assert plan.count("Sort [") == 3  # two find the latest landings, one orders each generator's months
