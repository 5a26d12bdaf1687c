"""Approximate reports against exact answers computed on the driver from the same rows."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from gridlens.catalog import REPORTS
from gridlens.vocab import TECHNOLOGY_SOURCES
from tests.conftest import data_root
from tests.test_landed_files import NUMBER

DATA_SETS = ["sf0.01", "odd"]


def _folder(name):
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no data set {name}")
    return path


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_distinct_generators_within_five_percent(spark, data_set):
    data_dir = _folder(data_set)
    rows = pq.read_table(os.path.join(data_dir, "generator_snapshots.parquet"),
                         columns=["stateid", "period", "plant_id", "generator_id"]).to_pylist()
    exact = defaultdict(set)
    for r in rows:
        exact[(r["stateid"], int(r["period"][:4]))].add((r["plant_id"], r["generator_id"]))
    got = {(r.stateid, r.year): r.generators
           for r in REPORTS["approx_distinct_generators"](spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, members in exact.items():
        assert abs(got[key] - len(members)) <= 0.05 * len(members), key


@pytest.mark.parametrize("data_set", DATA_SETS)
def test_capacity_quantiles_rank_within_one_percent(spark, data_set):
    data_dir = _folder(data_set)
    rows = pq.read_table(os.path.join(data_dir, "generator_snapshots.parquet")).to_pylist()
    december = [r for r in rows if r["period"].endswith("-12")]
    latest = max(r["period"] for r in december)
    current = {}
    for r in december:
        if r["period"] != latest:
            continue
        key = (r["plant_id"], r["generator_id"])
        if key not in current or r["fetched_at"] > current[key]["fetched_at"]:
            current[key] = r
    sizes = defaultdict(list)
    for r in current.values():
        text = r["net_summer_capacity_mw"] if r["net_summer_capacity_mw"] is not None else r["net_summer_capacity"]
        if text is not None and NUMBER.fullmatch(text):
            sizes[TECHNOLOGY_SOURCES.get(r["technology"], "Other")].append(float(text))
    got = {r.source: r for r in REPORTS["approx_capacity_quantiles"](spark, data_dir).collect()}
    assert set(got) == set(sizes)
    for source, values in sizes.items():
        values.sort()
        n = len(values)
        assert got[source].n == n
        for q, name in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = getattr(got[source], name)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (source, name, v)
            assert min(abs(rank - q * n) for rank in ranks) <= max(0.01 * n, 1), (source, name)
