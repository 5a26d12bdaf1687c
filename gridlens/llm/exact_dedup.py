"""Exact duplicates among documents, found through content-defined chunks.

Each text is cut where its own content says so (at the first sentence end after a
minimum length), so equal texts always give equal chunks.  A chunk gets a 128-bit
identifier, and the identifiers are verified: the distinct chunk contents are
brought together once, and an identifier that stood for two contents would be
replaced.  From then on a document is its recipe, the ordered list of its chunk
identifiers, and only recipes are compared and shuffled, never long texts.

Texts count as equal when they are identical after every run of ASCII white space
is replaced by one space.  A null text counts as empty.  Of equal documents the one
with the smallest ``doc_id`` stays (a null id comes last); of rows repeated with the
same id and text one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
# At least 512 characters up to a sentence end, at most 4,096 where none comes.
CHUNK = r"(?s).{512,4095}?[.!?] |.{1,4096}"
SEEDS = (11, 23, 47)

Identifier = Callable[[Column, int], Column]


def normal_text(text: Column) -> Column:
    """The text with every run of ASCII white space replaced by one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def content_chunks(text: Column) -> Column:
    """The normalised text cut at content-defined places; together the chunks are the text."""
    return F.regexp_extract_all(normal_text(text), F.lit(CHUNK), F.lit(0))


def chunk_identifier(chunk: Column, seed: int) -> Column:
    """Two independent 64-bit hashes of a chunk."""
    return F.struct(F.xxhash64(F.lit(seed), chunk).alias("high"),
                    F.xxhash64(F.lit(-seed), chunk).alias("low"))


def verified_seed(docs: DataFrame, identifier: Identifier = chunk_identifier) -> int:
    """A seed under which no identifier stands for two different chunks of ``docs``.

    Distinct contents are combined before the shuffle, so a chunk held by a third of
    all documents moves once per task.
    """
    chunks = docs.select(F.explode(content_chunks(F.col("text"))).alias("chunk"))
    for seed in SEEDS:
        contents = chunks.select(identifier(F.col("chunk"), seed).alias("id"), "chunk").distinct()
        if contents.groupBy("id").count().where("count > 1").isEmpty():
            return seed
    raise RuntimeError("chunk identifiers stood for different contents under every seed")


def recipe_of(text: Column, seed: int, identifier: Identifier = chunk_identifier) -> Column:
    """Ordered chunk identifiers of a text; an empty text has the empty list."""
    return F.transform(content_chunks(text), lambda chunk: identifier(chunk, seed))


def duplicate_groups(docs: DataFrame, identifier: Identifier = chunk_identifier) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    seed = verified_seed(docs, identifier)
    recipes = docs.select(
        "doc_id",
        recipe_of(F.col("text"), seed, identifier).alias("recipe"),
        F.sha2(normal_text(F.col("text")), 256).alias("text_sha256"),
        F.monotonically_increasing_id().alias("row")).checkpoint()
    groups = recipes.groupBy("recipe").agg(
        F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row")).alias("first"),
        F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without its duplicates, all columns unchanged.

    Only recipes are compared to find who stays.  The texts then move once, with
    copies under one id combined before the shuffle.
    """
    seed = verified_seed(docs.select("text"))
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"),
                        recipe_of(F.col("text"), seed).alias("recipe"))
    stays = keyed.groupBy("recipe").agg(F.min("id").alias("keep"))
    same = (keyed["recipe"] == stays["recipe"]) & keyed["id"].eqNullSafe(stays["keep"])
    return (keyed.join(stays, same, "left_semi")
                 .dropDuplicates(["id", "recipe"])
                 .select("doc.*"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the table with its group of equal texts and whether it stays."""
    return duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
