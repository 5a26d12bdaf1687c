"""Whitening of vectors: their leading principal components, each scaled to unit variance.

The components are the leading eigenvectors of the covariance, found by the Jacobi-Davidson
method without ever forming that matrix.  A block of directions is multiplied with the covariance
in one pass over the centred vectors: every block of rows adds its share.  A small subspace
gives approximate eigenvectors (Rayleigh-Ritz); for each that isn't exact yet, a correction
equation, projected away from what is known, is solved by a few steps of MINRES, all of them
together in the same passes; the corrections widen the subspace.  Eigenvectors whose residual
has reached double precision are locked.

Components become whole numbers first, and repeated vectors count once, so sums and means
are exact.  Vectors that are null or hold null or infinite components take no part, nor do vectors
of another length than most have.  Directions without any variance can't be scaled and are no
components: a table of one distinct vector has none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.vectors import complete, matrix, usual_length

COMPONENTS = 16
STEPS_PER_UNIT = 64
OFFSET = 1_000_000
MINRES_STEPS = 5
MOST_ROUNDS = 60
PRECISION = float(np.finfo(np.float64).eps)
BLOCK_ROWS = 8_192

Product = Callable[[np.ndarray], np.ndarray]


@dataclass
class Whitening:
    """``count`` distinct vectors with their ``sums``; ``components`` has one column per eigenvector."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    components: np.ndarray
    trace: float
    identity_error: float


def _orthonormal(new: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Directions of ``new`` outside the span of ``known``, as orthonormal columns."""
    for _ in range(2):
        new = new - known @ (known.T @ new)
        left, size, _ = np.linalg.svd(new, full_matrices=False)
        new = left[:, size > 1e-10 * max(1e-300, size.max(initial=0.0))]
    return new


def _corrections(multiply: Product, known: np.ndarray, values: np.ndarray, residuals: np.ndarray,
                 steps: int) -> np.ndarray:
    """Approximate solutions of (A - value) t = -residual orthogonal to ``known``, one per column, by MINRES.

    The columns go through their own recurrences, but share each pass of ``multiply``.
    """
    def project(x: np.ndarray) -> np.ndarray:
        return x - known @ (known.T @ x)

    columns = residuals.shape[1]
    v = project(-residuals)
    beta = np.linalg.norm(v, axis=0)
    v = v / np.maximum(beta, 1e-300)
    solution, v_old = np.zeros_like(v), np.zeros_like(v)
    w, w_old = np.zeros_like(v), np.zeros_like(v)
    left, beta_now = beta.copy(), np.zeros(columns)
    cos, cos_old, sin, sin_old = np.ones(columns), np.ones(columns), np.zeros(columns), np.zeros(columns)
    for _ in range(steps):
        step = project(multiply(v) - v * values)
        alpha = (v * step).sum(0)
        step = step - alpha * v - beta_now * v_old
        beta_next = np.linalg.norm(step, axis=0)
        # Givens rotations keep the small tridiagonal systems triangular.
        far = sin_old * beta_now
        near = cos_old * beta_now
        above = cos * near + sin * alpha
        corner = cos * alpha - sin * near
        size = np.maximum(np.hypot(corner, beta_next), 1e-300)
        cos_old, sin_old, cos, sin = cos, sin, corner / size, beta_next / size
        w, w_old = (v - far * w_old - above * w) / size, w
        solution = solution + cos * left * w
        left = -sin * left
        v_old, v, beta_now = v, step / np.maximum(beta_next, 1e-300), beta_next
    return solution


def leading_eigenvectors(multiply: Product, size: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    ``multiply`` gives the matrix times a block of columns.
    """
    basis = _orthonormal(np.random.default_rng(11).standard_normal((size, min(size, wanted + 4))), np.empty((size, 0)))
    images = multiply(basis)
    most = max(basis.shape[1] * 4, wanted * 3)
    for _ in range(MOST_ROUNDS):
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        turns = turns[:, np.argsort(-values)]
        values = np.sort(values)[::-1][:wanted]
        vectors, products = basis @ turns[:, :wanted], images @ turns[:, :wanted]
        residuals = products - vectors * values
        # What rounding leaves in a product of this size is all that may be left.
        done = np.linalg.norm(residuals, axis=0) <= 8 * PRECISION * np.sqrt(size) * max(values[0], 1e-300)
        if done.all() or basis.shape[1] == size:
            break
        # Locked vectors stay in the subspace, and corrections are orthogonal to them.
        found = _corrections(multiply, vectors, values[~done], residuals[:, ~done], MINRES_STEPS)
        if basis.shape[1] + found.shape[1] > most:
            keep = turns[:, :min(basis.shape[1], wanted * 2)]
            basis, images = basis @ keep, images @ keep
        new = _orthonormal(found / np.maximum(np.linalg.norm(found, axis=0), 1e-300), basis)
        if not new.shape[1]:
            break
        basis, images = np.hstack([basis, new]), np.hstack([images, multiply(new)])
    return values, vectors


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * float(STEPS_PER_UNIT)).astype(np.int64) + OFFSET


def _deviations(whole: np.ndarray, count: int, sums: np.ndarray) -> np.ndarray:
    """Vectors minus their mean; the difference is taken in whole numbers, so only the division rounds."""
    return (whole * count - sums) / count


def _distinct_blocks(vectors: DataFrame) -> RDD:
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.unique(_whole(matrix(batch.column(0))), axis=0)
            ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, rows.ravel())], ["x"])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                rows = matrix(batch.column(0).slice(at, BLOCK_ROWS), np.int64)
                yield pa.RecordBatch.from_pydict({"width": [rows.shape[1]], "rows": [rows.tobytes()]},
                                                 pa.schema({"width": pa.int32(), "rows": pa.binary()}))

    blocks = (vectors.select("vector").mapInArrow(whole, "x array<long>").distinct()
                     .mapInArrow(packed, "width int, rows binary").checkpoint())
    return blocks.rdd.map(lambda b: np.frombuffer(b.rows, np.int64).reshape(-1, b.width))


def fit_whitening(vectors: DataFrame, column: str = "embedding", wanted: int = COMPONENTS) -> Whitening:
    """Components of the distinct vectors in ``column``, at most ``wanted``."""
    kept = vectors.where(complete(column)).select(F.col(column).alias("vector"))
    length = usual_length(kept, "vector")
    if not length:
        return Whitening(0, np.zeros(0, np.int64), np.zeros(0), np.zeros((0, 0)), 0.0, 0.0)
    blocks = _distinct_blocks(kept.where(F.size("vector") == length))

    def total(share: Callable[[np.ndarray], np.ndarray], rows: RDD) -> np.ndarray:
        """The sum of every block's share; partial sums meet in a tree, not all on the driver."""
        return rows.map(share).treeReduce(np.add)

    counted = total(lambda x: np.concatenate(([len(x)], x.sum(0))), blocks)
    count, sums = int(counted[0]), counted[1:]
    centred = blocks.map(lambda x: _deviations(x, count, sums)).persist(StorageLevel.MEMORY_AND_DISK)
    trace = float(total(lambda x: np.array([np.einsum("ij,ij->", x, x)]), centred)[0]) / count
    values, found = np.zeros(0), np.zeros((length, 0))
    if trace > 0:
        values, found = leading_eigenvectors(
            lambda directions: total(lambda x: x.T @ (x @ directions), centred) / count, length, min(wanted, length))
        real = values > length * PRECISION * values[0] * 16
        values, found = values[real], found[:, real]
    error = 0.0
    if len(values):
        scaled = found / np.sqrt(values)
        identity = total(lambda x: (x @ scaled).T @ (x @ scaled), centred) / count
        error = float(np.abs(identity - np.eye(len(values))).max())
    centred.unpersist()
    return Whitening(count, sums, values, found, trace, error)


def whiten(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``whitened`` (an array, one number per component) and ``deviation`` added.

    ``deviation`` is the squared distance from the mean times the squared number of distinct vectors,
    null where it doesn't fit a long.  Rows whose vector takes no part are left out.  Columns
    of these names are replaced.
    """
    count, sums = fitted.count, fitted.sums
    scaled = fitted.components / np.sqrt(fitted.values)

    @F.arrow_udf("struct<whitened:array<double>,deviation:bigint>")
    def turned(column: pa.Array) -> pa.Array:
        whole = _whole(matrix(column))
        apart = _deviations(whole, count, sums)
        white = apart @ scaled
        ends = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
        too_great = np.einsum("ij,ij->i", apart, apart) * float(count) ** 2 >= 2.0 ** 63
        steps = whole * count - sums
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, white.ravel()),
             pa.array(np.einsum("ij,ij->i", steps, steps), mask=too_great)], ["whitened", "deviation"])

    kept = vectors.where(complete(column) & (F.size(column) == len(sums)) & F.lit(count > 0))
    names = [c for c in vectors.columns if c.lower() not in ("whitened", "deviation")]
    return kept.select(F.struct(*names).alias("row"), turned(F.col(column)).alias("found")).select("row.*", "found.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per embedding and component, with the share of the variance that the component explains."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(vectors)
    shares = F.array(*(F.lit(float(v / fitted.trace)) for v in fitted.values)).cast("array<double>")
    rows = whiten(vectors, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"),
                       "deviation", "whitened", F.get(shares, F.col("place")).alias("explained"),
                       F.lit(fitted.identity_error).alias("identity_error"))
