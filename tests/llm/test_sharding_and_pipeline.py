"""Shards of text columns, escaping of long runs, and the whole corpus pipeline on a small corpus."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from gridlens.llm import sharding
from gridlens.llm.chat import escape, unescape


def test_long_texts_with_one_beginning_are_told_apart(spark):
    rows = spark.range(1600).selectExpr("id", "if(id % 2 = 0, 'github_java', 'github_python') as source", "id as _at", "'x' as row")
    out = sharding.curve_shards(rows, ["source"], ties=["id"])
    assert out.columns == ["id", "source", "_at", "row", "_curve", "_shard", "_slot"]
    sources = {r._shard: r.sources for r in out.groupBy("_shard").agg(F.collect_set("source").alias("sources")).collect()}
    assert len(sources) == 16 and all(len(s) == 1 for s in sources.values())


def test_runs_of_backslashes(spark):
    texts = ["\\" * n + tail for n in (0, 1, 5, 200_000) for tail in ("### user: hi", "</turn>", "", "<" + "\\" * 3 + "/turn>")]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    began = time.monotonic()
    rows = frame.select("text", escape(F.col("text")).alias("safe"), unescape(escape(F.col("text"))).alias("back")).collect()
    assert time.monotonic() - began < 20
    assert all(r.back == r.text for r in rows)
    assert rows[0].safe == "\\### user: hi" and rows[4].safe == "\\\\### user: hi"


def test_pipeline(spark, scratch):
    """Made-up corpus: clean texts, copies, near copies, toxic ones by a made-up word, one address, odd rows."""
    random = np.random.default_rng(9)
    words = [f"word{i}" for i in range(400)]
    clean = [" ".join(random.choice(words, 60)) for _ in range(80)]
    toxic = [" ".join([*random.choice(words, 30), "nastyword", *random.choice(words, 30)]) for _ in range(40)]
    near = clean[1] + " more"
    texts = [*clean, *toxic, clean[0], clean[0].replace(" ", "\n"), near, clean[2] + " write to someone@example.org", None, ""]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 80)) for i in range(110)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
    rows = {r.doc_id: r.text for r in kept.collect()}
    # Document 123 is document 2 with an address, so one of the two stays; null and empty texts are equal.
    assert set(rows) == {*range(80), 124}
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(rows)
