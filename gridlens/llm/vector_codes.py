"""Vectors compressed to a few small numbers each, by codebooks that Lloyd's algorithm learns.

Every vector is cut into equal parts, and each part is written as the number of the nearest
entry in its position's codebook.  Components are first brought to whole numbers, so that
equal input gives equal codebooks however Spark deals out the rows.

The parts live with their entry while the codebooks are learned: blocks of parts are dealt
out by (position, entry, salt), and the salt spreads an entry that many vectors share.  In each
round the owners sum the parts they hold, the new entries go out, and only parts that are now
nearer to another entry move to that entry's owners in the next shuffle; all others stay where
they are.  A lost executor's blocks are computed anew from the table and the earlier codebooks.

Vectors that are null or hold null or infinite components take no part, nor do vectors of another
length than most have.  Components may be up to 32,767 in size.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.vectors import complete, matrix, usual_length

PARTS = 8
ENTRIES = 16
ROUNDS = 6
STEPS_PER_UNIT = 4096
BLOCK_ROWS = 20_000
LARGEST = 32_767

Key = tuple[int, int, int]


@dataclass
class Codebooks:
    """``entries[position]`` holds one row per entry; every component is a whole number."""

    entries: np.ndarray

    def digest(self) -> str:
        """SHA-256 of all components by position, entry and place, as decimals joined by commas."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _whole(vectors: np.ndarray) -> np.ndarray:
    if len(vectors) and np.abs(vectors).max() > LARGEST:
        raise ValueError(f"a vector's component is greater than {LARGEST}")
    return np.floor(vectors * float(STEPS_PER_UNIT)).astype(np.int64)


def nearest_entries(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of its nearest entry (the lower of equals) and the squared distance."""
    best, least = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max)
    for number, entry in enumerate(entries):
        apart = rows - entry
        distance = np.einsum("ij,ij->i", apart, apart)
        closer = distance < least
        best[closer], least[closer] = number, distance[closer]
    return best, least


def _first_entries(kept: DataFrame, parts: int, entries: int) -> np.ndarray:
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    whole = _whole(matrix(first.column(0).combine_chunks()))
    return whole.reshape(len(whole), parts, -1).transpose(1, 0, 2)


def _dealt(kept: DataFrame, codebooks: np.ndarray, salts: int) -> RDD:
    """Blocks of parts with the entry that each is nearest to: ((position, entry, salt), rows)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            whole = _whole(matrix(batch.column(0)))
            out = defaultdict(list)
            for position, rows in enumerate(np.split(whole, len(codebooks), axis=1)):
                nearest, _ = nearest_entries(rows, codebooks[position])
                for entry in np.unique(nearest):
                    mine = rows[nearest == entry]
                    # A batch's rows of one entry are spread evenly over its salts.
                    for salt, some in enumerate(np.array_split(mine, min(salts, len(mine)))):
                        for name, value in (("position", position), ("entry", int(entry)),
                                            ("salt", (salt + number) % salts), ("rows", some.tobytes())):
                            out[name].append(value)
            yield pa.RecordBatch.from_pydict(out, pa.schema(
                {"position": pa.int32(), "entry": pa.int32(), "salt": pa.int32(), "rows": pa.binary()}))

    width = codebooks.shape[2]
    blocks = kept.select("vector").mapInArrow(cut, "position int, entry int, salt int, rows binary").rdd
    return blocks.map(lambda b: ((b.position, b.entry, b.salt), np.frombuffer(b.rows, np.int64).reshape(-1, width)))


def _joined(blocks: Iterator[tuple[Key, np.ndarray]]) -> Iterator[tuple[Key, np.ndarray]]:
    """Small blocks of one key put together, up to a bounded size."""
    waiting: dict[Key, list[np.ndarray]] = defaultdict(list)
    held: dict[Key, int] = defaultdict(int)
    for key, rows in blocks:
        waiting[key].append(rows)
        held[key] += len(rows)
        if held.get(key, 0) >= BLOCK_ROWS:
            yield key, np.concatenate(waiting.pop(key))
            del held[key]
    for key, rows in waiting.items():
        yield key, np.concatenate(rows)


def _owned_sums(blocks: Iterator[tuple[Key, np.ndarray]]) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Per position and entry of a partition: the number of parts, then their sum."""
    sums: dict[tuple[int, int], np.ndarray] = {}
    for (position, entry, _), rows in blocks:
        total = np.concatenate(([len(rows)], rows.sum(0)))
        sums[position, entry] = sums.get((position, entry), 0) + total
    return iter(sums.items())


def learn_codebooks(vectors: DataFrame, column: str = "embedding", order: str = "vec_id", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for every position, starting from the first ``entries`` vectors by ``order``.

    With fewer vectors the codebooks are shorter; an empty table gives codebooks without entries.
    An entry that no part is nearest to stays as it is.
    """
    kept = vectors.where(complete(column)).select(F.col(order).alias("id"), F.col(column).alias("vector"))
    length = usual_length(kept, "vector")
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    if not length:
        return Codebooks(np.empty((parts, 0, 0), np.int64))
    kept = kept.where(F.size("vector") == length)
    books = _first_entries(kept, parts, entries)
    owners = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salts = -(-owners // parts)

    def owner(key: Key) -> int:
        position, entry, salt = key
        return position * salts + salt + entry * 7

    state, before = _dealt(kept, books, salts).partitionBy(owners, owner), None
    for turn in range(rounds):
        state = state.mapPartitions(_joined, True).persist(StorageLevel.MEMORY_AND_DISK)
        # At most parts x entries rows come back, however many vectors there are.
        sums = state.mapPartitions(_owned_sums).reduceByKey(np.add).collect()
        if before is not None:
            before.unpersist()
        before, books = state, books.copy()
        for (position, entry), total in sums:
            books[position, entry] = total[1:] // total[0]
        if turn < rounds - 1:
            state = _after_moves(state, books, owners, owner, salts)
    before.unpersist()
    return Codebooks(books)


def _after_moves(state: RDD, books: np.ndarray, owners: int, owner, salts: int) -> RDD:
    """The blocks under new entries; parts that keep their entry aren't shuffled."""
    def stay(block: tuple[Key, np.ndarray]) -> list[tuple[Key, np.ndarray]]:
        (position, entry, _), rows = block
        same = rows[nearest_entries(rows, books[position])[0] == entry]
        return [(block[0], same)] if len(same) else []

    def move(block: tuple[Key, np.ndarray]) -> Iterator[tuple[Key, np.ndarray]]:
        (position, entry, salt), rows = block
        nearest, _ = nearest_entries(rows, books[position])
        for other in np.unique(nearest[nearest != entry]):
            mine = rows[nearest == other]
            for i, some in enumerate(np.array_split(mine, min(salts, len(mine)))):
                yield (position, int(other), (salt + i) % salts), some

    # Both sides are dealt out by the same owners, so their union joins partitions in place.
    return state.flatMap(stay, True).union(state.flatMap(move).partitionBy(owners, owner))


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, column: str = "embedding") -> DataFrame:
    """``vectors`` with ``code`` (entry numbers by position) and ``error`` (squared distance) added.

    Rows whose vector takes no part are left out.  Columns named code or error are replaced.
    """
    books = codebooks.entries
    parts, entries, width = books.shape

    @F.arrow_udf("struct<code:array<int>,error:bigint>")
    def coded(column: pa.Array) -> pa.Array:
        whole = _whole(matrix(column))
        found = [nearest_entries(rows, books[i]) for i, rows in enumerate(np.split(whole, parts, axis=1))]
        codes = np.stack([n for n, _ in found], axis=1).astype(np.int32)
        ends = np.arange(len(codes) + 1, dtype=np.int32) * parts
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(ends, codes.ravel()), pa.array(sum(d for _, d in found))], ["code", "error"])

    kept = vectors.where(complete(column) & (F.size(column) == parts * width) & F.lit(entries > 0))
    names = [c for c in vectors.columns if c.lower() not in ("code", "error")]
    return (kept.select(F.struct(*names).alias("row"), coded(F.col(column)).alias("found"))
                .select("row.*", "found.*"))


def decode_vectors(coded: DataFrame, codebooks: Codebooks, column: str = "code") -> DataFrame:
    """``coded`` with ``decoded``: the vector that each code stands for, as doubles."""
    books = codebooks.entries

    @F.arrow_udf("array<double>")
    def decoded(codes: pa.Array) -> pa.Array:
        numbers = matrix(codes, np.int64)
        rows = np.concatenate([books[i][numbers[:, i]] for i in range(len(books))], axis=1) / STEPS_PER_UNIT
        return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())

    return coded.withColumn("decoded", decoded(F.col(column)))


def codes_of_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding's code as hex digits, its error, and the error of all embeddings with its label."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "embedding", "label")
    codebooks = learn_codebooks(vectors)
    coded = encode_vectors(vectors, codebooks).select(
        "vec_id", "label", F.lower(F.array_join(F.transform("code", lambda n: F.lpad(F.hex(n), 2, "0")), "")).alias("code"),
        "error")
    of_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.digest()).alias("codebooks_sha256"))
