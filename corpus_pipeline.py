"""From raw documents to token ids: filter, remove near copies, redact, mix, encode.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is
written and read again before the next stage, so that a stage that fails can be
repeated alone. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bookflow.llm.common import stored, table
from bookflow.llm.mixing import mix
from bookflow.llm.neardup import keep_first
from bookflow.llm.pieces import encode
from bookflow.llm.private import redact
from bookflow.llm.quality import keep_good


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that fail a base rule or are far outside what their language and source show."""
    return keep_good(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return keep_first(docs)


def personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return redact(docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and samples documents so that sources come near their target weights."""
    return mix(docs)


def encoding(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the piece ids of every text, in the vocabulary of the folder TOKENIZER_DIR."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("mixing", mixture),
    ("encoding", encoding),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
