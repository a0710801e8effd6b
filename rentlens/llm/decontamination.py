"""Find passages of benchmark items in training documents, and remove them.

Words are runs of digits, letters a-z and non-ASCII characters after lower-casing
A-Z.  Every ten consecutive words of an item form a window; an item of one to
nine words is a window itself.  The windows' hashes are broadcast, every
position of every document is looked up among them, and each match is verified
word by word.  Only the matches, and one row for each document, are shuffled.

A broadcast holds at most ``PART_WINDOWS`` windows.  A larger benchmark is cut in
parts by hash, and the documents are scanned once for each part.

NULL texts, and texts without words, have no windows and no hits.  Rows that
share both id and text are searched as one document.  An item with a NULL id still marks words;
only its id is missing from the list of items.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.tables import ascii_lower, stored

WINDOW = 10
PART_WINDOWS = 1_000_000
_BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"


def words(text: Column) -> Column:
    """The words of a text, as an array; empty for NULL."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), _BREAK + "+"), "")


def benchmark_windows(benchmark: DataFrame, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct window (``hash``, ``length``, ``window``) with the ``items`` that hold it."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(text_col)).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    windows = items.select("item", length.alias("length"), F.explode(F.transform(starts, lambda i: F.slice("words", i, length))).alias("window"))
    return windows.groupBy("length", "window").agg(F.collect_set("item").alias("items")).withColumn("hash", F.xxhash64("window"))


def find_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    part_windows: int = PART_WINDOWS,
) -> DataFrame:
    """One row per document: ``n_words``, ``hits`` (hit word positions, from 0) and ``items``.

    The document is named by its id and ``text_hash``; ``n_rows`` rows of ``docs`` hold it.
    """
    windows = stored(benchmark_windows(benchmark, item_col), "benchmark-windows")
    parts = max(1, -(-windows.count() // part_windows))
    lengths = [r["length"] for r in windows.select("length").distinct().collect()] or [WINDOW]
    scanned = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), words(F.col(text_col)).alias("words"))
    placed = scanned.select("*", F.posexplode_outer("words").alias("pos", "word")).drop("word")
    hashes = [F.xxhash64(F.slice("words", F.col("pos") + 1, n)) for n in lengths]
    keyed = placed.withColumn("key", hashes[0] if len(hashes) == 1 else F.explode(F.array(*hashes)))

    def matches(part: int) -> DataFrame:
        known = F.broadcast(windows.where(F.pmod("hash", F.lit(parts)) == part))
        same = (F.col("key") == F.col("hash")) & (F.slice("words", F.col("pos") + 1, F.col("length")) == F.col("window"))
        found = keyed.join(known, same, "left").where("items is not null or pos is null or pos = 0")
        return found.select("id", "text_hash", F.size("words").alias("n_words"), "pos", "length", "items")

    found = reduce(DataFrame.union, [matches(part) for part in range(parts)])
    spans = F.collect_set(F.when(F.col("items").isNotNull(), F.struct("pos", "length")))
    # Each part and window length looks at a row's first word once.
    n_rows = F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0) / (parts * len(lengths))
    merged = found.groupBy("id", "text_hash").agg(
        n_rows.cast("int").alias("n_rows"), F.max("n_words").alias("n_words"), spans.alias("spans"), F.collect_set("items").alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["pos"], s["pos"] + s["length"] - 1)))
    return merged.select(
        "id", "text_hash", "n_rows", "n_words", F.array_distinct(covered).alias("hits"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items")
    )


def drop_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """The documents that hold no window of the benchmark, all columns kept."""
    hit = find_hits(docs, benchmark, id_col, text_col, item_col).where(F.size("hits") > 0).select("id", "text_hash")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash"))
    return rows.join(stored(hit, "benchmark-hits"), same, "left_anti").select("row.*")


def cut_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """All documents, with hit words (and what separates them from the word before) cut out of the text."""
    hit = find_hits(docs, benchmark, id_col, text_col, item_col).where(F.size("hits") > 0).select("id", "text_hash", "hits")
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("row_id"), F.xxhash64(text_col).alias("row_hash"), F.col(text_col).alias("whole"))
    same = F.col("row_id").eqNullSafe(F.col("id")) & (F.col("row_hash") == F.col("text_hash"))
    pieces = F.regexp_extract_all("whole", F.lit(rf"{_BREAK}*{_WORD}+(?:{_BREAK}+\z)?"), F.lit(0))
    rest = F.concat_ws("", F.filter(pieces, lambda piece, i: ~F.array_contains("hits", i)))
    text = F.when(F.col("hits").isNull(), F.col("whole")).otherwise(rest)
    joined = rows.join(stored(hit, "benchmark-hits"), same, "left")
    return joined.select([(text if c == text_col else F.col("row").getField(c)).alias(c) for c in docs.columns])
