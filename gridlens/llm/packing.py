"""Documents packed into as few token sequences of a fixed length as best fit finds.

Every document ends with an end token.  One longer than a sequence is cut into whole
sequences, its first piece taking what is over.  The other pieces are packed in rounds:
each partition places its pieces, longest first, where they leave the least room.  Nearly
full sequences are done; the others go on as single items to a round with fewer partitions,
until one partition holds what is left or nothing fits together any more.

A null text counts as empty and gives one piece with the end token alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.word_pieces import WordTable, small_batches

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
LENGTH = 1024
NEARLY_FULL = 1020
ITEMS_PER_TASK = 50_000
FAN_IN = 8


def document_pieces(docs: DataFrame, tokenizer_path: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, piece, start, length, ids (array of int), ids_crc32."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(tokenizer_path)
        for batch in small_batches(batches):
            ids, bounds = table.encode(batch.column(1))
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            sizes = np.diff(bounds)
            counts = -(-sizes // length)
            doc = np.repeat(np.arange(len(sizes)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            first = sizes - (counts - 1) * length
            start = np.where(piece == 0, 0, first[doc] + (piece - 1) * length)
            taken = np.where(piece == 0, first[doc], length)
            at = np.append(bounds[doc] + start, len(ids)).astype(np.int32)
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(taken, pa.int64()), pa.ListArray.from_arrays(at, ids.view(np.int32)),
                 pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids array<int>, ids_crc32 long")


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Bins of item numbers: each item, largest first, goes where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = rooms >> sizes[i]
        if fitting:
            room = sizes[i] + (fitting & -fitting).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
            bins[b].append(i)
        else:
            room, b = capacity, len(bins)
            bins.append([i])
        left = room - sizes[i]
        by_room[left].append(b)
        rooms |= 1 << left
    return bins


def _packed_partition(capacity: int):
    def pack(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(parts)
        if not parts:
            return
        rows = pd.concat(parts, ignore_index=True)
        filled, items, offsets = rows["filled"].tolist(), rows["items"].tolist(), rows["offsets"].tolist()
        out = []
        for members in best_fit(filled, capacity):
            at, held, places = 0, [], []
            for m in members:
                held.append(items[m])
                places.append(np.asarray(offsets[m]) + at)
                at += filled[m]
            out.append((at, np.concatenate(held), np.concatenate(places)))
        yield pd.DataFrame(out, columns=["filled", "items", "offsets"])

    return pack


def place_items(items: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """Sequences for ``items`` (item, length): item, sequence_id, offset.

    A task holds at most about ``ITEMS_PER_TASK`` items in any round.
    """
    bins = items.select(F.col("length").cast("int").alias("filled"), F.array("item").alias("items"),
                        F.array(F.lit(0)).alias("offsets"))
    waiting, done = items.count(), None
    tasks = max(1, -(-waiting // ITEMS_PER_TASK))
    while True:
        packed = (bins.repartition(tasks)
                      .mapInPandas(_packed_partition(capacity), "filled int, items array<long>, offsets array<int>")
                      .checkpoint())
        bins = packed.where(F.col("filled") < capacity * NEARLY_FULL // LENGTH)
        before, waiting = waiting, bins.count()
        last = tasks == 1 or not waiting or waiting > 0.95 * before
        full = packed if last else packed.where(F.col("filled") >= capacity * NEARLY_FULL // LENGTH)
        done = full if done is None else done.unionByName(full)
        if last:
            break
        tasks = max(-(-tasks // FAN_IN), -(-waiting // ITEMS_PER_TASK))
    return (done.withColumn("sequence_id", F.monotonically_increasing_id())
                .select("sequence_id", F.explode(F.arrays_zip("items", "offsets")).alias("at"))
                .select(F.col("at.items").alias("item"), "sequence_id", F.col("at.offsets").cast("long").alias("offset")))


def pack_pieces(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``pieces`` needs a stored, unique ``item`` number.

    Whole sequences keep their own; their ids are negative, so that they meet no other.
    """
    whole = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    placed = place_items(short.select("item", "length"), capacity)
    return whole.unionByName(short.join(placed, "item").select(whole.columns))


def pack_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Where every piece of every document lies: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    pieces = (document_pieces(docs, tokenizer_path).drop("ids")
              .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    return pack_pieces(pieces).drop("item")


def packed_sequences(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The sequences themselves: sequence_id, ids, and doc_ids (one for each piece, in order)."""
    pieces = (document_pieces(docs, tokenizer_path)
              .withColumn("item", F.monotonically_increasing_id()).checkpoint())
    parts = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return pack_pieces(pieces).groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.flatten("parts.ids").alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of every piece of the table's documents in sequences of 1,024 tokens."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
