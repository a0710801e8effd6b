"""Rank documents for search items by the words they share, rare words first.

A document's score sums, over the item's words, the word's weight times a share
that grows with its number of occurrences and shrinks with the document's length
(a BM25 formula in integers, so equal documents score exactly alike).

1. Each document becomes a bag: how often it holds each word of the items.  All
   other words only count towards its length.
2. Documents with equal bags and equal length terms ``m`` form a class.  Classes
   are sorted by a hash of the bag, and equal bags verify it.
3. Each class is scored once against all items.  Tasks keep the best classes for
   each item, which then give way to their members, by rising document id.

Only words of the items are broadcast, at most about ``PART_WORDS`` at once (one
item's words stay together).  More items are ranked in parts, each with a scan of
its own.

NULL texts and texts without words match nothing.  Repeated rows are documents of
their own, so each takes a rank.  A NULL document id ranks behind all others of
equal score.  Items that share an id count as one with the words of all; so do
those without id.  Items without words, and those that no document matches, have no
rows, nor does an empty table.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from rentlens.llm.decontamination import words
from rentlens.llm.tables import stored

BEST = 10
PART_WORDS = 500_000
_PIECE_BYTES = 1 << 20
_TASK_CLASSES = 10_000
_SCORES = 1 << 20
#: Lower-cases A-Z and blanks all other ASCII characters but a-z and digits.
_PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, about a megabyte at a time."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _bags(numbers):
    """For batches of (id, text): the number of words, and pairs of word number and occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, bags = [], []
            for text in batch.column(1):
                held = Counter()
                for piece in _pieces((text.as_py() or b"").translate(_PLAIN)):
                    held.update(map(numbers.value.get, piece))
                totals.append(held.total())
                held.pop(None, None)
                bags.append(np.array(sorted(held.items()), dtype="<i4").tobytes())
            yield pa.record_batch([batch.column(0), pa.array(totals, pa.int64()), pa.array(bags, pa.binary())], names=["id", "n_words", "bag"])

    return run


def _count_holders(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many bags of each batch hold each word."""
    for frame in frames:
        found, holders = np.unique(np.frombuffer(b"".join(frame["bag"]), "<i4")[::2], return_counts=True)
        yield pd.DataFrame({"word": found, "holders": holders})


def _best_classes(weights: np.ndarray, first: np.ndarray, items: np.ndarray, n_items: int, best: int):
    """For classes (``m``, ``bag``, ``ids``): the ``best`` ones for each item.

    ``items[first[w]:first[w + 1]]`` are the items that hold word ``w``.
    """

    def score(part: pd.DataFrame) -> np.ndarray:
        word, times = np.frombuffer(b"".join(part["bag"]), "<i4").reshape(-1, 2).T.astype(np.int64)
        row = np.repeat(np.arange(len(part)), part["bag"].map(len) // 8)
        points = weights[word] * (1_000_000_000 * times // (1000 * times + 8 * part["m"].to_numpy()[row]))
        held_by = first[word + 1] - first[word]
        entry = np.repeat(np.arange(len(word)), held_by)
        place = np.arange(len(entry)) - np.repeat(np.cumsum(held_by) - held_by, held_by)
        scores = np.zeros((len(part), n_items), dtype=np.int64)
        np.add.at(scores, (row[entry], items[first[word[entry]] + place]), points[entry])
        return scores

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        top, floor = None, np.ones(n_items, dtype=np.int64)
        step = max(1, min(_SCORES // n_items, 500))
        for frame in frames:
            for i in range(0, len(frame), step):
                part = frame.iloc[i : i + step]
                scores = score(part)
                row, item = np.nonzero(scores >= floor)
                ids = part["ids"].iloc[row]
                found = pd.DataFrame({"item": item, "score": scores[row, item], "first_id": [i[0] for i in ids], "ids": ids.array})
                both = found if top is None else pd.concat([top, found])
                in_order = both.sort_values(["item", "score", "first_id"], ascending=[True, False, True], na_position="last")
                top = in_order.groupby("item").head(best)
                full = top.groupby("item")["score"].agg(["size", "min"]).query("size == @best")
                floor[full.index] = full["min"]
        if top is not None:
            yield top[["item", "score", "ids"]]

    return run


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    best: int = BEST,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    part_words: int = PART_WORDS,
) -> DataFrame:
    """The ``best`` documents of each item: item id, ``rank`` (from 1), document id and ``score``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    id_type, item_type = texts.schema["id"].dataType, items.schema[item_col].dataType
    queried = stored(items.select(F.col(item_col).alias("item"), F.explode(words(F.col(item_text_col))).alias("word")).distinct(), "item-words")
    parts = max(1, -(-queried.count() // part_words))

    def ranked(part: int) -> DataFrame | None:
        pairs = queried.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toPandas()
        number, vocabulary = pd.factorize(pairs["word"])
        item, item_ids = pd.factorize(pairs["item"].astype(object), use_na_sentinel=False)
        item_ids = [None if pd.isna(i) else i for i in item_ids]
        by_word = np.argsort(number, kind="stable")
        first = np.searchsorted(number[by_word], np.arange(len(vocabulary) + 1))

        known = spark.sparkContext.broadcast({word.encode(): i for i, word in enumerate(vocabulary)})
        shape = StructType([StructField("id", id_type), StructField("n_words", LongType())]).add("bag", "binary")
        bags = stored(texts.mapInArrow(_bags(known), shape).where("n_words > 0"), "bags")
        n_docs, length = bags.agg(F.count("*"), F.sum("n_words")).first()
        holders = np.zeros(len(vocabulary), dtype=np.int64)
        for word, held_by in bags.select("bag").mapInPandas(_count_holders, "word int, holders long").groupBy("word").agg(F.sum("holders")).collect():
            holders[word] = held_by
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held_by + 1))) for held_by in holders.tolist()], dtype=np.int64)

        m = F.expr(f"10 + (90 * n_words * {n_docs}L) div {length or 1}L")
        placed = bags.where(F.length("bag") > 0).select("id", m.alias("m"), "bag", F.xxhash64("bag").alias("hash"))
        # No more than ``best`` members of a class can be among the best documents.
        by_id = Window.partitionBy("hash", "m", "bag").orderBy(F.asc_nulls_last("id"))
        members = placed.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= best)
        in_order = F.array_sort(F.collect_list(F.struct("place", "id"))).getField("id")
        classes = stored(members.groupBy("hash", "m", "bag").agg(in_order.alias("ids")), "bag-classes")
        scored = StructType([StructField("item", LongType()), StructField("score", LongType()), StructField("ids", classes.schema["ids"].dataType)])
        found = (
            classes.repartition(-(-classes.count() // _TASK_CLASSES) or 1, "hash").select("m", "bag", "ids")
            .mapInPandas(_best_classes(weights, first, item[by_word], len(item_ids), best), scored)
        )
        names = spark.createDataFrame(list(enumerate(item_ids)), StructType([StructField("item", LongType()), StructField("item_id", item_type)]))
        by_score = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
        single = found.select("item", "score", F.explode("ids").alias("id")).withColumn("rank", F.row_number().over(by_score))
        return single.where(F.col("rank") <= best).join(F.broadcast(names), "item").select(
            F.col("item_id").alias(item_col), F.col("rank").cast(IntegerType()).alias("rank"), F.col("id").alias(id_col), "score"
        )

    return reduce(DataFrame.union, [ranked(part) for part in range(parts)])
