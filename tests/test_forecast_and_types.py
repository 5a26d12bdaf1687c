"""Forecasts against the year before, and types of generation mixes."""

from __future__ import annotations

import math
import os

import pytest

from gridlens.plans.mix_types import mix_types_of
from gridlens.plans.world import country_share_columns
from gridlens.sources.schemas import SCHEMAS
from gridlens.sources.tables import read_table
from tests.conftest import data_root, ts


def _records(spark, months):
    rows = [{"period": period, "plant_id": 1, "location": place, "sectorid": "1", "fueltypeid": code, "generation": value,
             "page_id": 1, "fetched_at": ts("2024-01-01")} for place, code, period, value in months]
    schema = SCHEMAS["generation_records"]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def _countries(spark, mixes):
    schema = SCHEMAS["country_energy"]
    names = ["coal_electricity", "gas_electricity", "wind_electricity"]
    rows = [{"country": country, "year": year, **dict(zip(names, mix))} for country, year, mix in mixes]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_alike_mixes_share_a_type_numbered_by_size(spark):
    rows = {(r.country, r.year): (r.mix_type, r.distance) for r in mix_types_of(_countries(spark, [
        ("A", 2000, (9.0, 1.0, 0.0)), ("A", 2001, (8.0, 2.0, 0.0)), ("A", 2002, (0.0, 1.0, 9.0)),
        ("B", 2000, (17.0, 3.0, 0.0)), ("B", 2001, (0.0, 0.0, 0.0)), ("B", 2002, (None, None, None))]), types=2).collect()}
    assert {key: kind for key, (kind, _) in rows.items()} == {("A", 2000): 1, ("A", 2001): 1, ("B", 2000): 1, ("A", 2002): 2}
    assert rows["A", 2002][1] == pytest.approx(0) and rows["B", 2000][1] == pytest.approx(0)
    assert rows["A", 2000][1] == pytest.approx(math.sqrt(0.05 ** 2 * 2))


def test_fewer_mixes_than_types_and_none(spark):
    few = [("A", 2000, (1.0, 0.0, 0.0)), ("B", 2000, (2.0, 0.0, 0.0)), ("C", 2000, (0.0, 1.0, 0.0)), ("D", 2000, (0.0, 0.0, 1.0))]
    rows = {r.country: r.mix_type for r in mix_types_of(_countries(spark, few)).collect()}
    assert rows["A"] == rows["B"] == 1 and {rows["C"], rows["D"]} == {2, 3}
    assert [tuple(r) for r in mix_types_of(_countries(spark, few[:2])).orderBy("country").collect()] == [
        ("A", 2000, 1, 0.0), ("B", 2000, 1, 0.0)]
    assert mix_types_of(_countries(spark, few).limit(0)).count() == 0


def test_every_mix_is_nearest_to_its_own_type(spark):
    table = read_table(spark, os.path.join(data_root(), "sf0.01"), "country_energy")
    mixes = {(r[0], r[1]): r[3:] for r in country_share_columns(table).collect() if None not in r[3:]}
    kinds = {(r.country, r.year): (r.mix_type, r.distance) for r in mix_types_of(table).collect()}
    assert kinds.keys() == mixes.keys()
    groups = [[mixes[key] for key, (kind, _) in kinds.items() if kind == number] for number in range(1, 9)]
    assert [len(g) for g in groups] == sorted((len(g) for g in groups), reverse=True) and groups[7]
    centres = [[sum(column) / len(group) for column in zip(*group)] for group in groups]
    for key, (kind, distance) in kinds.items():
        assert distance == pytest.approx(math.dist(mixes[key], centres[kind - 1]))
        assert distance <= min(math.dist(mixes[key], centre) for centre in centres) + 0.01
