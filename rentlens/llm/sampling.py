"""Samples of labelled documents, small enough to fit a model in one process."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tables import stored


def fold(id_col: str, folds: int):
    """A document's fold, from 0: the CRC-32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)).cast("int")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Texts (``text``) and labels (``label``) of at most ``rows`` labelled documents of ``docs``.

    The ids with the smallest hashes are taken, so the choice is even over the
    table and the same in every run.  Labels that are NULL are left out; of an
    id with several labels the largest counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label).alias("label"))
    known = known.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    chosen = stored(known.orderBy(F.xxhash64("id"), "id").limit(rows), "labelled-ids")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", F.col("label").cast("int").alias("label"))
