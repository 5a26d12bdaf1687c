"""Filters of a bounded size that tell which rows a scan may skip: bits at the places of the wanted keys.

A full filter skips less, and never anything wanted.  Whoever needs exactly the wanted rows joins
what is left; the rest of the table then doesn't have to move.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 1 << 16
FILTER_BITS = 2_048 * SEGMENT_BITS
# Every executor keeps its own copy of a filter, so one with few keys shrinks to about so many bits for each.
BITS_PER_KEY = 32


def shrunk(bits: np.ndarray) -> np.ndarray:
    """The filter with its halves laid over each other for as long as it stays sparse; no key is lost."""
    while len(bits) % (SEGMENT_BITS // 4) == 0 and 8 * len(bits) >= 2 * BITS_PER_KEY * np.bitwise_count(bits).sum(dtype=np.int64):
        bits = bits[:len(bits) // 2] | bits[len(bits) // 2:]
    return bits


def filter_of(keys: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """A filter of at most ``size`` bits with the bit of every key set; the executors make it in segments."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = batch.column(0).to_numpy()
            for segment in np.unique(bits // SEGMENT_BITS):
                held = segments.setdefault(int(segment), np.zeros(SEGMENT_BITS, bool))
                held[bits[bits // SEGMENT_BITS == segment] % SEGMENT_BITS] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(segments), pa.int64()), pa.array([np.packbits(s).tobytes() for s in segments.values()], pa.binary())],
            ["segment", "bits"])

    bit = F.pmod(keys[keys.columns[0]], F.lit(size)).alias("bit")
    rows = (keys.select(bit).repartition(F.floor(F.col("bit") / SEGMENT_BITS))
                .mapInArrow(packed, "segment long, bits binary").toArrow())
    out = np.zeros((size // SEGMENT_BITS, SEGMENT_BITS // 8), np.uint8)
    for segment, bits in zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()):
        out[segment] = np.frombuffer(bits, np.uint8)
    return shrunk(out.ravel())


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys.view(np.int64) % (len(bits) * 8)
    return bits[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1


def may_be_wanted(bits: np.ndarray, key: str) -> Column:
    """Whether a row's key passes the filter; only the key goes to Python, and null counts as 0."""
    @F.arrow_udf("boolean")
    def found(keys: pa.Array) -> pa.Array:
        return pa.array(passes(bits, keys.fill_null(0).to_numpy()), pa.bool_())

    return found(F.col(key).cast("long"))
