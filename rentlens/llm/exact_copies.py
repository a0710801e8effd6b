"""Find and drop documents whose text is an exact copy of another's.

Two passes over 64-bit text hashes.  The first fills a pair of Bloom filters
per task, one for hashes seen and one for hashes seen again, and merges them
piece by piece; the merged second filter knows every hash that occurs twice,
and a few that do not.  In the second pass only the rows that this filter
reports are shuffled and compared by their SHA-256 digest; all others are
single for certain and pass straight through.

The filter's size is bounded.  A table too large for it has more single rows
reported as possible copies: they are shuffled too, and the result stays the same.

Texts are equal when they are identical after lower-casing A-Z; a NULL text
counts as empty.  Of equal texts the row with the largest id stays; a NULL id
ranks below all others.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.bloom import MAX_FILTER_BYTES, build_filter, tester
from rentlens.llm.tables import ascii_lower, stored

def _normal(text: Column) -> Column:
    return ascii_lower(F.coalesce(text, F.lit("")))


def mark_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """One row per input row: its id, the id that stays, and its group's size.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``
    (hex digest of the normalised text).  Rows that share both id and text all
    count in ``group_size`` and are all marked alike.  Other columns of
    ``docs`` are not read.
    """
    digests = stored(
        docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(_normal(F.col(text_col)), 256)).alias("digest"))
        .withColumn("hash", F.xxhash64("digest")),
        "text-digests",
    )
    repeats = build_filter(digests.select("hash"), digests.count(), repeated=True, max_bytes=max_filter_bytes)
    tested = digests.withColumn("maybe", tester(docs.sparkSession, repeats)("hash"))
    single = tested.where(~F.col("maybe")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "digest"
    )
    again = tested.where("maybe").select("id", "digest")
    groups = stored(again.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")), "copy-groups")
    compared = again.join(groups, "digest").select("id", "keep_id", "group_size", "digest")
    return single.union(compared).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """The documents without exact copies: one row of each group, all columns kept.

    Rows that share the largest id of their group are told apart by their
    other columns, so that exactly one stays, the same in every run.
    """
    rows = docs.select(F.struct("*").alias("row"), _normal(F.col(text_col)).alias("normal"))
    hashed = rows.select("row", F.xxhash64("normal").alias("hash"), F.unhex(F.sha2("normal", 256)).alias("digest"))
    hashes = stored(hashed.select("hash"), "text-hashes")
    repeats = build_filter(hashes, hashes.count(), repeated=True, max_bytes=max_filter_bytes)
    tested = hashed.withColumn("maybe", tester(docs.sparkSession, repeats)("hash"))
    rank = F.struct(F.col("row").getField(id_col), F.to_json("row"))
    kept = tested.where("maybe").groupBy("digest").agg(F.max_by("row", rank).alias("row"))
    return tested.where(~F.col("maybe")).select("row").union(kept.select("row")).select("row.*")
