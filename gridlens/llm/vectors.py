"""Helpers for columns that hold vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(column: str) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return F.col(column).isNotNull() & F.forall(
        F.col(column).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < math.inf))


def usual_length(vectors: DataFrame, column: str) -> int:
    """The commonest length (the greater one of two equally common); 0 for an empty table."""
    lengths = vectors.groupBy(F.size(column).alias("length")).count()
    row = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return row.length if row else 0


def matrix(column: pa.Array, kind: type = np.float64) -> np.ndarray:
    """An Arrow column of equally long lists as one row per list."""
    if not len(column):
        return np.empty((0, 0), kind)
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(column), -1)
