"""Remove blocks of lines that an earlier document, or an earlier place, already holds.

Every three consecutive lines form a window.  Windows that occur more than once
are found by their hashes; each occurrence after the first, in order of document
id and line, is marked unless it overlaps the first, and the lines that marked
windows cover are removed.

A text of one or two lines, or a NULL text, has no window and stays as it is.
Windows of blank lines are ignored.  Rows that share both id and text count as
one document, so none of them loses lines to another.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tables import stored

WINDOW = 3


def find_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that lose lines: ``id``, ``text_hash`` and ``cut``, the line numbers from 0."""
    # Two hashes with different seeds make a 128-bit key.
    hashed = F.transform(F.split(text_col, "\n"), lambda l: F.struct(F.xxhash64(l).alias("a"), F.xxhash64(F.lit(1), l).alias("b"), (F.trim(l) != "").alias("filled")))
    lines = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), hashed.alias("lines"))
    # Line i of the three shifted arrays is a window, so no window row carries the whole text.
    shifted = [F.slice("lines", i + 1, F.greatest(F.size("lines") - WINDOW + 1, F.lit(0))).alias(f"l{i}") for i in range(WINDOW)]
    rows = lines.select("id", "text_hash", F.posexplode(F.arrays_zip(*shifted)).alias("line", "window"))
    parts = [F.col("window").getField(f"l{i}") for i in range(WINDOW)]
    windows = rows.where(reduce(or_, [p["filled"] for p in parts])).select(
        "id", "text_hash", "line", F.xxhash64(*[p["a"] for p in parts]).alias("key_1"), F.xxhash64(*[p["b"] for p in parts]).alias("key_2")
    )
    place = F.struct("id", "text_hash", "line")
    repeated = windows.groupBy("key_1", "key_2").agg(F.min(place).alias("earliest"), F.count("*").alias("n")).where("n > 1")
    first = F.col("earliest")
    overlaps = F.col("id").eqNullSafe(first["id"]) & (F.col("text_hash") == first["text_hash"]) & (F.col("line") < first["line"] + WINDOW)
    later = windows.join(stored(repeated, "repeated-windows"), ["key_1", "key_2"]).where(~overlaps)
    marked = later.groupBy("id", "text_hash").agg(F.collect_set("line").alias("starts"))
    covered = F.flatten(F.transform("starts", lambda i: F.sequence(i, i + WINDOW - 1)))
    return marked.select("id", "text_hash", F.array_distinct(covered).alias("cut"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All documents with repeated lines taken out; every other column as it was."""
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"), F.split(text_col, "\n").alias("lines"))
    # The list of cuts grows with the corpus, so it is merged rather than broadcast.
    cuts = find_repeated_lines(docs, id_col, text_col).hint("merge")
    joined = rows.join(cuts, F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "cut")
    rest = F.transform(left, lambda i: F.col("lines")[i])
    text = F.when(F.col("cut").isNull(), F.col("row").getField(text_col)).otherwise(F.concat_ws("\n", rest))
    return joined.select([(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
