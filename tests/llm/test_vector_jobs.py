"""Vector codes and whitening against plain numpy, with odd rows among the vectors."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from gridlens.llm import vector_codes, whitening

SCHEMA = "vec_id long, embedding array<float>, label int, code string, whitened double"


def _table(spark, folder, count=300, width=16):
    """Random vectors: many copies of one, ties, a null vector, null and infinite components, another length."""
    values = np.random.default_rng(4).standard_normal((count, width)).astype(np.float32)
    values[: count // 3] = values[0]
    rows = [(i, v.tolist(), i % 3 or None, "x", 1.0) for i, v in enumerate(values)]
    odd = [(1000, None, 1, "x", 1.0), (1001, [None] * width, 1, "x", 1.0), (1002, [float("nan")] * width, 1, "x", 1.0),
           (1003, [float("inf")] * width, 1, "x", 1.0), (1004, [0.5] * (width // 2), 1, "x", 1.0)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(7).write.parquet(f"{folder}/embeddings.parquet")
    return values.astype(np.float64), np.array([i % 3 or -1 for i in range(count)])


def _codebooks(values, parts=8, entries=16, rounds=6):
    pieces = np.split(np.floor(values * 4096).astype(np.int64), parts, axis=1)
    books = [p[:entries].copy() for p in pieces]
    for _ in range(rounds):
        for piece, book in zip(pieces, books):
            nearest = ((piece[:, None] - book) ** 2).sum(2).argmin(1)
            for entry in set(nearest):
                book[entry] = piece[nearest == entry].sum(0) // (nearest == entry).sum()
    return pieces, books


def test_codes_match_lloyd_on_one_machine(spark, scratch):
    values, labels = _table(spark, scratch)
    pieces, books = _codebooks(values)
    apart = [((p[:, None] - b) ** 2).sum(2) for p, b in zip(pieces, books)]
    codes = ["".join(f"{n:02x}" for n in row) for row in np.stack([a.argmin(1) for a in apart], axis=1)]
    errors = sum(a.min(1) for a in apart)
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    rows = {r.vec_id: tuple(r)[1:] for r in vector_codes.codes_of_embeddings(spark, scratch).collect()}
    assert rows == {i: (codes[i], errors[i], errors[labels == labels[i]].sum(), digest) for i in range(len(values))}


def test_parts_that_keep_their_entry_stay_in_place(spark):
    owner = lambda key: key[0]
    blocks = spark.sparkContext.parallelize([((0, 0, 0), np.array([[0], [9]])), ((0, 1, 0), np.array([[8]]))])
    moved = vector_codes._after_moves(blocks.partitionBy(3, owner), np.array([[[0], [9]]]), 3, owner, 1)
    assert moved.getNumPartitions() == 3
    assert sorted((k, r.ravel().tolist()) for k, r in moved.collect()) == [((0, 0, 0), [0]), ((0, 1, 0), [8]), ((0, 1, 0), [9])]


def test_decoded_vectors_are_their_entries(spark):
    rows = [(i, [float(i % 5), 1.0, 2.0, -0.5]) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    books = vector_codes.learn_codebooks(table, parts=2, entries=5)
    decoded = vector_codes.decode_vectors(vector_codes.encode_vectors(table, books), books)
    assert all(r.decoded == r.embedding and r.error == 0 for r in decoded.collect())
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.learn_codebooks(table, parts=3)


def test_whitened_vectors(spark, scratch):
    values, _ = _table(spark, scratch, width=24)
    whole = np.floor(values * 64).astype(np.int64) + 1_000_000
    distinct = np.unique(whole, axis=0)
    count, sums = len(distinct), distinct.sum(0)
    covariance = ((distinct * count - sums) / count).T @ ((distinct * count - sums) / count) / count
    spread, vectors = np.linalg.eigh(covariance)
    expected = (whole * count - sums) / count @ vectors[:, ::-1][:, :16] / np.sqrt(spread[::-1][:16])
    rows = whitening.whitened_embeddings(spark, scratch).orderBy("vec_id", "component").toPandas()
    found = rows.whitened.to_numpy().reshape(len(values), 16)
    assert list(rows.component[:16]) == list(range(1, 17)) and set(rows.n) == {count}
    assert np.allclose(found * np.sign((found * expected).sum(0)), expected, atol=1e-10)
    assert np.allclose(rows.explained[:16], spread[::-1][:16] / np.trace(covariance), rtol=1e-12)
    assert rows.identity_error.max() < 1e-12
    assert list(rows.deviation[::16]) == ((whole * count - sums) ** 2).sum(1).tolist()


@pytest.mark.parametrize("spread", [np.geomspace(1, 1e-9, 120), np.r_[np.ones(5), np.full(115, 0.5)], np.r_[3.0, np.zeros(119)]])
def test_eigenvectors_of_hard_spectra(spread):
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((120, 120)))
    matrix = turn * spread @ turn.T
    values, vectors = whitening.leading_eigenvectors(lambda x: matrix @ x, 120, 8)
    assert np.allclose(values, spread[:8], atol=1e-13)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-13 * spread[0] * 10
    assert np.allclose(vectors.T @ vectors, np.eye(8), atol=1e-12)


def test_tables_without_usable_or_different_vectors(spark, scratch):
    empty = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    same = spark.createDataFrame([(i, [0.5] * 8) for i in range(4)], "vec_id long, embedding array<float>")
    assert vector_codes.encode_vectors(empty, vector_codes.learn_codebooks(empty)).count() == 0
    assert whitening.whiten(empty, whitening.fit_whitening(empty)).count() == 0
    assert {r.error for r in vector_codes.encode_vectors(same, vector_codes.learn_codebooks(same)).collect()} == {0}
    assert [r.whitened for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[]] * 4
    empty.withColumn("label", empty.vec_id.cast("int")).write.parquet(f"{scratch}/embeddings.parquet")
    assert vector_codes.codes_of_embeddings(spark, scratch).count() == 0
    assert whitening.whitened_embeddings(spark, scratch).count() == 0
