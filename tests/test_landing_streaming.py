"""Landing and streaming: increments, reruns and restarts all give the same current table."""

from __future__ import annotations

import os
import re

from pyspark.sql import functions as F

from gridlens.plans.capacity import SNAPSHOT_KEY
from gridlens.plans.generation import RECORD_KEY
from gridlens.plans.landing import (
    CURRENT_GENERATION,
    CURRENT_GENERATORS,
    land_generation_batch,
    land_generator_batch,
)
from gridlens.operators.landing import read_current
from gridlens.sources.tables import read_table
from gridlens.streaming.current import (
    stream_current_generation,
    stream_monthly_totals,
)
from tests.conftest import assert_same_rows, data_root, make_tables, ts

SMALL = "sf0.001"


def _records(spark):
    return read_table(spark, os.path.join(data_root(), SMALL), "generation_records")


def _expected_current(records):
    """Brute force: the latest landing per key, computed on the driver."""
    best = {}
    for r in records.collect():
        key = (r.plant_id, r.fueltypeid, r.period)
        if key not in best or r.fetched_at > best[key].fetched_at:
            best[key] = r
    return best


def _landing_order_batches(records, n):
    """Split records into ``n`` increments by landing time, in landing order."""
    cuts = records.approxQuantile("fetched_at_s", [i / n for i in range(1, n)], 0.0)
    ranges = [None, *cuts, None]
    batches = []
    for lo, hi in zip(ranges, ranges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("fetched_at_s") > lo)
        if hi is not None:
            cond = cond & (F.col("fetched_at_s") <= hi)
        batches.append(records.where(cond).drop("fetched_at_s"))
    return batches


def test_increments_and_reruns_give_the_same_table(spark, scratch):
    records = _records(spark)
    once = os.path.join(scratch, "once")
    land_generation_batch(records, once, once + "_q")
    with_seconds = records.withColumn("fetched_at_s", F.unix_timestamp("fetched_at").cast("double"))
    batches = _landing_order_batches(with_seconds, 3)
    stepwise = os.path.join(scratch, "stepwise")
    for b in batches:
        land_generation_batch(b, stepwise, stepwise + "_q")
    land_generation_batch(batches[1], stepwise, stepwise + "_q")   # a rerun of an old batch
    a = [tuple(r) for r in read_current(spark, once, CURRENT_GENERATION, RECORD_KEY).collect()]
    b = [tuple(r) for r in read_current(spark, stepwise, CURRENT_GENERATION, RECORD_KEY).collect()]
    assert_same_rows(a, b)
    best = _expected_current(records)
    assert len(a) == len(best)
    q_once = spark.read.parquet(once + "_q").dropDuplicates([*RECORD_KEY, "fetched_at"]).count()
    q_step = spark.read.parquet(stepwise + "_q").dropDuplicates([*RECORD_KEY, "fetched_at"]).count()
    bad = records.where(F.col("generation").isNotNull()
                        & ~F.col("generation").rlike(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"))
    assert q_once == q_step == bad.dropDuplicates(["plant_id", "fueltypeid", "period", "fetched_at"]).count()
    reasons = spark.read.parquet(once + "_q").select("reason").distinct().collect()
    assert all(r.reason.startswith("generation is not a number") for r in reasons)


def test_generator_landing_twice_is_idempotent(spark, scratch):
    snapshots = read_table(spark, os.path.join(data_root(), SMALL), "generator_snapshots")
    path = os.path.join(scratch, "gen")
    land_generator_batch(snapshots, path, path + "_q")
    first = sorted(map(str, read_current(spark, path, CURRENT_GENERATORS, SNAPSHOT_KEY).collect()))
    land_generator_batch(snapshots, path, path + "_q")
    second = sorted(map(str, read_current(spark, path, CURRENT_GENERATORS, SNAPSHOT_KEY).collect()))
    assert first == second
    assert len(first) == snapshots.select("plant_id", "generator_id", "period").distinct().count()


def _split_into_files(spark, records, folder, n):
    with_seconds = records.withColumn("fetched_at_s", F.unix_timestamp("fetched_at").cast("double"))
    for i, b in enumerate(_landing_order_batches(with_seconds, n)):
        b.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part{i}"))
    return [os.path.join(folder, f"part{i}") for i in range(n)]


def test_stream_restart_neither_loses_nor_doubles(spark, scratch):
    records = _records(spark)
    parts = _split_into_files(spark, records, os.path.join(scratch, "parts"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    table, checkpoint = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    # First run sees two landed files, then stops.
    for p in parts[:2]:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{os.path.basename(p)}-{f}"))
    stream_current_generation(spark, landing, table, checkpoint, files_per_batch=1)
    # The third file lands; the restarted stream picks up only what is new.
    for f in os.listdir(parts[2]):
        if f.endswith(".parquet"):
            os.link(os.path.join(parts[2], f), os.path.join(landing, f"part2-{f}"))
    stream_current_generation(spark, landing, table, checkpoint, files_per_batch=1)
    final = stream_current_generation(spark, landing, table, checkpoint, files_per_batch=1)
    best = _expected_current(records)
    rows = final.collect()
    assert len(rows) == len(best)
    for r in rows:
        src = best[(r.plant_id, r.fueltypeid, r.period)]
        assert r.fetched_at == src.fetched_at


def _gen(period, plant, code, value, fetched, location="TX"):
    return {"period": period, "plant_id": plant, "location": location, "sectorid": "1",
            "fueltypeid": code, "generation": value, "generation_units": "megawatthours",
            "page_id": 1, "fetched_at": ts(fetched)}


def test_stream_totals_follow_revisions_and_late_records(spark, scratch):
    landing = os.path.join(scratch, "landing")
    first = os.path.join(scratch, "first")
    second = os.path.join(scratch, "second")
    make_tables(spark, first, {"generation_records": [
        _gen("2021-01", 1, "COW", "10", "2021-03-01"),
        _gen("2021-01", 2, "COW", "5", "2021-03-01"),
        _gen("2021-01", 2, "NUC", "1", "2021-03-01", location="CA"),
    ]})
    make_tables(spark, second, {"generation_records": [
        _gen("2021-01", 1, "COW", "12", "2022-06-01"),            # revision, 17 months late
        _gen("2019-07", 3, "WND", "4", "2022-06-01"),            # first landing, years late
        _gen("2021-01", 2, "ALL", "99", "2022-06-01"),           # unmapped code
    ]})
    os.makedirs(landing)
    table, totals, ckpt = (os.path.join(scratch, n) for n in ("current", "totals", "ckpt"))
    os.link(os.path.join(first, "generation_records.parquet",
                         [f for f in os.listdir(os.path.join(first, "generation_records.parquet"))
                          if f.endswith(".parquet")][0]), os.path.join(landing, "a.parquet"))
    out = stream_monthly_totals(spark, landing, table, totals, ckpt)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("CA", "2021-01", "Nuclear", 1.0), ("TX", "2021-01", "Coal", 15.0)]
    os.link(os.path.join(second, "generation_records.parquet",
                         [f for f in os.listdir(os.path.join(second, "generation_records.parquet"))
                          if f.endswith(".parquet")][0]), os.path.join(landing, "b.parquet"))
    out = stream_monthly_totals(spark, landing, table, totals, ckpt)
    assert sorted(tuple(r) for r in out.collect()) == [
        ("CA", "2021-01", "Nuclear", 1.0), ("TX", "2019-07", "Wind", 4.0),
        ("TX", "2021-01", "Coal", 17.0)]


def test_a_small_batch_rewrites_nothing_and_an_empty_table_is_empty(spark, scratch):
    table = os.path.join(scratch, "table")
    assert read_current(spark, table, CURRENT_GENERATION, RECORD_KEY).count() == 0
    make_tables(spark, scratch, {"generation_records": [
        _gen("2021-01", 1, "COW", "10", "2021-03-01"), _gen("2021-02", 1, "COW", "5", "2021-03-01")]})
    records = read_table(spark, scratch, "generation_records")
    land_generation_batch(records, table, table + "_q")
    before = {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    land_generation_batch(records.where("period = '2021-01'"), table, table + "_q")
    after = {os.path.join(d, f) for d, _, names in os.walk(table) for f in names if f.endswith(".parquet")}
    assert before < after
    assert read_current(spark, table, CURRENT_GENERATION, RECORD_KEY).count() == 2


def _land(spark, folder, landing, name, rows):
    """Put hand-built records into the stream's folder as one file."""
    make_tables(spark, folder, {"generation_records": rows})
    part = os.path.join(folder, "generation_records.parquet")
    os.makedirs(landing, exist_ok=True)
    for file in (f for f in os.listdir(part) if f.endswith(".parquet")):
        os.link(os.path.join(part, file), os.path.join(landing, f"{name}.parquet"))


def test_a_record_that_moves_to_another_state_leaves_the_old_total(spark, scratch):
    landing, paths = os.path.join(scratch, "landing"), [os.path.join(scratch, n) for n in ("current", "totals", "ckpt")]
    _land(spark, os.path.join(scratch, "1"), landing, "a", [
        _gen("2021-01", 1, "COW", "10", "2021-03-01"), _gen("2021-01", 2, "NG", "4", "2021-03-01"),
        _gen("2020-01", 1, "COW", "3", "2021-03-01")])
    stream_monthly_totals(spark, landing, *paths)
    _land(spark, os.path.join(scratch, "2"), landing, "b", [_gen("2021-01", 1, "COW", "10", "2022-03-01", location="CA")])
    moved = stream_monthly_totals(spark, landing, *paths)
    assert sorted(tuple(r) for r in moved.collect()) == [
        ("CA", "2021-01", "Coal", 10.0), ("TX", "2020-01", "Coal", 3.0), ("TX", "2021-01", "Gas", 4.0)]


def test_only_the_wanted_years_are_opened(spark, scratch):
    table = os.path.join(scratch, "table")
    make_tables(spark, scratch, {"generation_records": [
        _gen("2020-01", 1, "COW", "3", "2021-03-01"), _gen("2021-01", 1, "COW", "10", "2021-03-01")]})
    land_generation_batch(read_table(spark, scratch, "generation_records"), table, table + "_q")
    current = read_current(spark, table, CURRENT_GENERATION, RECORD_KEY, partitions={"year": ["2021"]})
    assert [r.period for r in current.collect()] == ["2021-01"]
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*year", plan)
