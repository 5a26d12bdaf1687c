"""Repeated lines across documents, also when one word was inserted, removed or replaced.

Lines are taken in order (by doc_id, then line number), and one goes when an earlier line that
stays has the same words.  From five words on, one word may differ too; in shorter lines that is too
much of them.  Letters A-Z count as lower case and white space doesn't count.  Lines without
words stay.

Two lines one word apart have equal first or second halves.  Lines that share no half with any
other text are settled by that; the others emit the hash of the line without each of its words
in turn.  Lines with equal hashes meet there and are decided in rounds: a line stays once no earlier
neighbour is left, and goes once one of them stays.  Whoever goes is verified word by word.

What a scan may skip is told by filters of a fixed size: bits at the places of the wanted
hashes.  A full filter skips less, and never anything wanted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.key_filters import SEGMENT_BITS, filter_of, passes
from gridlens.llm.shingles import mixed, powers, text_words
from gridlens.llm.word_pieces import small_batches

MIN_WORDS = 5
FILTER_BITS = 2_048 * SEGMENT_BITS
_BASE = 0xD6E8FEB86659FD93
_INVERSE = pow(_BASE, -1, 1 << 64)
# How a key was made: without the word at a certain place, without some word, from the whole line.
_KINDS = _CUT_HERE, _CUT, _UNCUT = 0, 1, 2
_WHOLE, _LEFT, _RIGHT, _REPLACED = (np.uint64(x) for x in (3, 5, 7, 11))


def _joined(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all lines in a row, and where each line's words begin and end."""
    words = list(text_words(lines))
    bounds = np.concatenate(([0], np.cumsum([len(w) for w in words], dtype=np.int64)))
    return np.concatenate([*words, np.empty(0, np.uint64)]), bounds


class LineHashes:
    """Hashes of runs of words within many lines; a run's hash doesn't depend on where it stands."""

    def __init__(self, words: np.ndarray):
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * powers(_BASE, len(words)))))
        self.back = powers(_INVERSE, len(words) + 2)

    def run(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * self.back[start]

    def whole_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self.run(start, end) * _WHOLE)

    def half_keys(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Four keys per line; lines one word apart share at least one: halves as for this length and for one less."""
        keys = []
        for size in (end - start, end - start - 1):
            half = size // 2
            rest = size - half
            keys.append(self.run(start, start + half) + size.astype(np.uint64) * _LEFT)
            keys.append(self.run(end - rest, end) * _RIGHT + size.astype(np.uint64))
        return mixed(np.stack(keys, axis=1))

    def deletion_keys(self, start: np.ndarray, end: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of lines without the given word: with the word's place, and without it."""
        after = (self.sums[end] - self.sums[word + 1]) * self.back[start + 1]
        left = self.run(start, word) + after
        return mixed(left * _REPLACED + (word - start).astype(np.uint64)), mixed(left * _WHOLE)


def one_word_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether at most one word was inserted, removed or replaced; words are given by their hashes."""
    if abs(len(a) - len(b)) > 1:
        return False
    differ = np.flatnonzero(a[:len(b)] != b[:len(a)])
    same = int(differ[0]) if len(differ) else min(len(a), len(b))
    short, long = sorted((a[same:], b[same:]), key=len)
    return bool(np.array_equal(short[1:], long[1:]) if len(short) == len(long) else np.array_equal(short, long[1:]))


def _lines(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), F.posexplode(F.split(text, "\n", -1)).alias("line_no", "line"))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        words, bounds = _joined(batch.column(2))
        full = np.flatnonzero(np.diff(bounds) > 0)
        start, end = bounds[full], bounds[full + 1]
        hashes = LineHashes(words)
        compared = end - start >= MIN_WORDS
        keys = hashes.half_keys(start[compared], end[compared])
        ends = np.concatenate(([0], np.cumsum(compared * keys.shape[1]))).astype(np.int32)
        taken = pa.array(full)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(taken), batch.column(1).take(taken),
             pa.array(hashes.whole_keys(start, end).view(np.int64)),
             pa.ListArray.from_arrays(ends, keys.ravel().view(np.int64))],
            ["doc_id", "line_no", "hash", "halves"])


def _shared(rows: DataFrame, key: str) -> DataFrame:
    """Keys that two different lines (by ``hash``) have."""
    return rows.groupBy(key).agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select(key)


def _open_lines(signed: DataFrame) -> DataFrame:
    """Lines that share a half with another text: hash and first place, each text once."""
    bits = filter_of(_shared(signed.select("hash", F.explode("halves").alias("half")), "half"), FILTER_BITS)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            halves = batch.column(3)
            line = np.repeat(np.arange(len(halves)), np.diff(halves.offsets.to_numpy()))
            keys = halves.flatten().to_numpy()
            yield batch.select([0, 1, 2]).take(pa.array(np.unique(line[passes(bits, keys)])))

    rows = signed.mapInArrow(chosen, "doc_id long, line_no int, hash long")
    return rows.groupBy("hash").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """hash, first and line of the wanted lines.  Other lines don't leave their scan."""
    def place(doc: np.ndarray, line: np.ndarray) -> np.ndarray:
        return mixed(doc.astype(np.int64).view(np.uint64) * _WHOLE + line.astype(np.uint64) * np.uint64(_BASE)).view(np.int64)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(place(*(c.to_numpy() for c in batch.columns)))], ["place"])

    bits = filter_of(wanted.select("first.doc_id", "first.line_no").mapInArrow(placed, "place long"), FILTER_BITS)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            here = passes(bits, place(batch.column(0).to_numpy(), batch.column(1).to_numpy()))
            lines = batch.column(2).filter(pa.array(here))
            words, bounds = _joined(lines)
            full = np.diff(bounds) > 0
            keys = LineHashes(words).whole_keys(bounds[:-1][full], bounds[1:][full])
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), lines.filter(pa.array(full))], ["hash", "line"])

    lines = _lines(docs).mapInArrow(found, "hash long, line string")
    return lines.join(wanted, "hash").dropDuplicates(["hash"])


def _variants(bits: np.ndarray | None):
    """Keys of lines without one word and of whole lines; with a filter, only those that pass it."""
    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1 << 20):
            words, bounds = _joined(batch.column(1))
            hashes = LineHashes(words)
            lines = np.arange(batch.num_rows)
            line = np.repeat(lines, np.diff(bounds))
            replaced, removed = hashes.deletion_keys(bounds[line], bounds[line + 1], np.arange(len(words)))
            taken = np.concatenate((line, line, lines))
            keys = np.concatenate((replaced, removed, hashes.whole_keys(bounds[:-1], bounds[1:])))
            kinds = np.repeat([_CUT_HERE, _CUT, _UNCUT], [len(line), len(line), len(lines)])
            if bits is not None:
                kept = passes(bits, keys)
                taken, keys, kinds = taken[kept], keys[kept], kinds[kept]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(taken)), pa.array(keys.view(np.int64)), pa.array(kinds, pa.int32())],
                ["hash", "key", "kind"])

    return variants


def _decided(members: DataFrame) -> DataFrame:
    """Lines that go because of an earlier neighbour that stays: hash and that line's place (keep).

    ``members`` has key, kind, hash and first.  All lines cut at the same place are neighbours; a whole
    line is the neighbour of those that equal it without a word.
    """
    now, gone = members.withColumn("stays", F.lit(False)).checkpoint(), None
    while not now.where("not stays").isEmpty():
        alive = [F.min(F.when(F.col("kind") == k, F.col("first"))).alias(f"any{k}") for k in _KINDS]
        staying = [F.min(F.when((F.col("kind") == k) & F.col("stays"), F.col("first"))).alias(f"stay{k}") for k in _KINDS]

        def other(name: str) -> Column:
            side = F.when(F.col("kind") == _CUT_HERE, F.col(f"{name}{_CUT_HERE}")).when(
                F.col("kind") == _CUT, F.col(f"{name}{_UNCUT}")).otherwise(F.col(f"{name}{_CUT}"))
            return F.when(side < F.col("first"), side)

        met = now.join(now.groupBy("key").agg(*alive, *staying), "key")
        verdicts = met.where("not stays").groupBy("hash").agg(
            F.min(other("stay")).alias("keep"), F.min(other("any")).alias("waits_for")).checkpoint()
        goes = verdicts.where("keep is not null").select("hash", "keep")
        gone = goes if gone is None else gone.unionByName(goes)
        left = now.join(verdicts, "hash", "left").where("keep is null")
        now = left.select(*members.columns, (F.col("stays") | F.col("waits_for").isNull()).alias("stays")).checkpoint()
    return gone if gone is not None else members.select("hash", F.col("first").alias("keep")).where("false")


def _verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        near = [one_word_apart(a, b) for a, b in zip(text_words(batch.column(0)), text_words(batch.column(1)))]
        yield batch.select([2, 3]).filter(pa.array(near, pa.bool_()))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per line that goes: doc_id, line_no (from 0), keep_doc_id, keep_line_no, edits (0 or 1).

    The line named to keep stays itself.  Rows without doc_id are passed over.
    """
    docs = docs.where("doc_id is not null")
    place = F.struct("doc_id", "line_no")
    signed = _lines(docs).mapInArrow(
        _signed, "doc_id long, line_no int, hash long, halves array<long>").checkpoint()
    texts = _texts(docs, _open_lines(signed).checkpoint()).select("hash", "line", "first").checkpoint()
    cut = "hash long, key long, kind int"
    bits = filter_of(_shared(texts.select("hash", "line").mapInArrow(_variants(None), cut), "key"), FILTER_BITS)
    members = texts.select("hash", "line").mapInArrow(_variants(bits), cut).join(texts.select("hash", "first"), "hash")
    gone = _decided(members)
    kept = texts.select(F.col("first").alias("keep"), F.col("line").alias("kept_line"))
    near = gone.join(texts, "hash").join(kept, "keep").select("line", "kept_line", "hash", "keep").mapInArrow(
        _verified, "hash long, keep struct<doc_id:long,line_no:int>")
    firsts = signed.groupBy("hash").agg(F.min(place).alias("first")).join(near, "hash", "left")
    goes = signed.select("hash", place.alias("at")).join(firsts, "hash").where("at != first or keep is not null")
    return goes.select("at.*", F.coalesce("keep", "first").alias("k"), F.col("keep").isNotNull().cast("int").alias("edits")).select(
        "doc_id", "line_no", F.col("k.doc_id").alias("keep_doc_id"), F.col("k.line_no").alias("keep_line_no"), "edits")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated lines taken out of ``text``; a document may end up empty."""
    gone = repeated_lines(docs).groupBy("doc_id").agg(F.collect_set("line_no").alias("lines"))
    packed = docs.select(F.struct("*").alias("doc"))
    joined = packed.join(gone, F.col("doc.doc_id") == gone["doc_id"], "left")
    kept = F.filter(F.split("doc.text", "\n", -1), lambda line, i: ~F.array_contains(F.col("lines"), i))
    text = F.when(F.col("lines").isNull(), F.col("doc.text")).otherwise(F.array_join(kept, "\n"))
    return joined.select(*((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))


def repeated_lines_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the table's documents that repeats an earlier one, with the line that stays."""
    return repeated_lines(spark.read.parquet(f"{data_dir}/documents.parquet"))
