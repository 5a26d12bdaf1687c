"""From raw documents to packed training sequences, in five stages.

Toxic documents go first, then exact and near duplicates (one of each group stays).  Personal
data in the rest is masked, and the documents are packed into sequences of 1,024 tokens.
Every stage reads all that the one before it kept; all but the last return the columns of
``documents``.

Null and empty texts are equal to each other, so one document of them stays and is packed as the
end mark alone.  Of equal texts the row with the smallest doc_id stays.  Further columns pass
through, and an empty table gives no sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm.exact_dedup import drop_exact_duplicates
from gridlens.llm.near_duplicates import drop_near_duplicates
from gridlens.llm.packing import TOKENIZER, pack_documents
from gridlens.llm.private_data import redact_private_data
from gridlens.llm.toxicity import drop_toxic_documents
from gridlens.session import work_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def with_private_data_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact_private_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))


STAGES = [
    ("toxicity", without_toxic),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", with_private_data_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each but the last is stored before the next reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = work_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, sf_dir)
