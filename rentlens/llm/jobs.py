"""The corpus operations as jobs over a folder of tables.

Each function takes the session and the folder that holds ``documents`` (and,
where it needs them, ``benchmark``, ``labels`` or ``conversations``), works on
the whole table and returns one row per document or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.llm import bpe, conversations, decontamination, exact_copies, near_copies, personal_data, quality
from rentlens.llm import lexical_search, repeated_lines, toxicity, warc, whitening
from rentlens.llm import repeated_passages as passages
from rentlens.llm.sampling import fold
from rentlens.sources.storage import fresh_dir
from rentlens.sources.tables import read_table


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of each other, and which row of each group stays."""
    return exact_copies.mark_copies(read_table(spark, data_dir, "documents"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their four-word shingles."""
    return near_copies.near_copy_groups(read_table(spark, data_dir, "documents"), shingle_words=4)


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and of which items."""
    found = decontamination.find_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.withColumn("row", F.explode(F.sequence(F.lit(1), "n_rows"))).select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of each document, as a count and digests of the ids and of the text they decode to.

    The tokenizer file is ``word_bpe_49k.json`` in ``tokenizer_dir``, by default
    the folder that the environment variable TOKENIZER_DIR names.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = bpe.tokenize(read_table(spark, data_dir, "documents"), path)
    return found.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document; one third of the labels is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 3) == 1
    model = quality.fit(docs, labels.where(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the blocks of lines that occur earlier in the corpus."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that occur earlier in the corpus, with their original offsets."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents"))


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations of the log that are no beginnings of longer ones, as training text."""
    return conversations.render_conversations(read_table(spark, data_dir, "conversations"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document; one quarter of the labels is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = fold("doc_id", 4) == 2
    scored = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "worst")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds e-mail addresses, IP addresses, card and phone numbers."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the archives of all web pages hold of each page, read back record by record."""
    pages = read_table(spark, data_dir, "pages")
    streams, archives = fresh_dir(spark, "page-streams"), fresh_dir(spark, "page-archives")
    warc.write_archives(warc.page_records(pages), streams)
    records = warc.read_records(warc.normalise(spark, streams, archives))
    id_type = pages.schema["page_id"].dataType
    return records.select(
        warc.page_of("record_id").cast(id_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        warc.page_of("refers_to").cast(id_type).alias("refers_to"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the 16 main directions of all distinct ones, scaled to equal width."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
