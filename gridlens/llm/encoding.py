"""Texts to token ids and back.

Texts are cut into words, each distinct word is encoded once per task, and its ids are put
back at the word's positions.  Decoding looks the ids up in the vocabulary, which is small
and fixed, and joins the pieces.  A null text counts as empty and has no ids.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.llm.word_pieces import WordTable, small_batches

WORD_TOKENIZER = "word_bpe_49k.json"


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """One row per document: doc_id, ids (array of int)."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(tokenizer_path)
        for batch in small_batches(batches):
            ids, bounds = table.encode(batch.column(1))
            lists = pa.ListArray.from_arrays(bounds.astype(np.int32), ids.view(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded ``text`` added; special tokens are kept."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_path)
        pieces = pa.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
        for batch in small_batches(batches):
            ids = batch.column(1)
            lengths = np.concatenate(([0], np.cumsum(pc.list_value_length(ids).to_numpy()))).astype(np.int32)
            joined = pa.ListArray.from_arrays(lengths, pieces.take(ids.flatten()))
            if tokenizer.decoder is None:
                text = pc.binary_join(joined, " ")
            else:
                text = pa.array([tokenizer.decoder.decode(tokens) for tokens in joined.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), ids, text], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens per document, with digests of its ids and of the text they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path)
    return decode_documents(encoded, path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
