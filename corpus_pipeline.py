"""Clean a document corpus and turn it into tokens, stage by stage.

Each stage is a function of the session, the documents that the stage before
it kept, and the folder of tables.  Its result is written as Parquet in the
session's shared folder and read back as the documents of the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm import bpe, decontamination, exact_copies, near_copies, quality
from rentlens.llm.sampling import fold
from rentlens.llm.tables import stored
from rentlens.sources.tables import read_table


def of_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality model accepts; a third of the labels is left for testing it."""
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 3) != 1)
    return quality.drop_rejected(docs, quality.fit(docs, labels))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with equal text, the one with the largest id stays."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id stays."""
    return near_copies.drop_near_copies(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no passage of the benchmark."""
    return decontamination.drop_documents(docs, read_table(spark, data_dir, "benchmark"))


def as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, by the tokenizer file in the folder that TOKENIZER_DIR names."""
    encoded = bpe.tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "n_tokens", "tokens", "decoded")


STAGES = [
    ("quality", of_good_quality),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("decontamination", without_benchmark_text),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
