"""Search results against a plain scoring of every pair, on made-up words."""

import math
import random
import re
import string
from collections import Counter

import pytest

from rentlens.llm import lexical_search

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
ODD = [None, "", " \n.", "one", "One ONE one", "ÀB àb Ä", "a@b_c-d", "x" * 50_000, "word " * 300_000]


def plain(texts, items, best):
    bags = [Counter(re.findall(r"[a-z0-9\x80-\U0010ffff]+", (t or "").translate(LOWER))) for t in texts]
    filled = [b for b in bags if b]
    n, length = len(filled), sum(b.total() for b in filled)
    found = []
    for item, text in items.items():
        scores = []
        for doc, bag in enumerate(bags):
            m = 10 + 90 * bag.total() * n // length
            words = set(re.findall(r"[a-z0-9\x80-\U0010ffff]+", text.translate(LOWER)))
            weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(w in b for b in filled) + 1))) for w in words}
            score = sum(weight[w] * (10**9 * bag[w] // (1000 * bag[w] + 8 * m)) for w in words if bag[w])
            scores += [(-score, doc)] if score > 0 else []
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:best], 1)]
    return sorted(found)


@pytest.mark.parametrize("part_words", [7, lexical_search.PART_WORDS])
def test_results_match_a_plain_scoring_of_every_pair(spark, documents, part_words):
    draw = random.Random(3)
    prose = lambda n: " ".join(f"w{min(draw.randrange(60), draw.randrange(60))}" for _ in range(n))
    texts = [*ODD, *(prose(draw.randrange(1, 60)) for _ in range(150)), *["w1 w2 other"] * 40, *["w2 w1 unlike"] * 10]
    items = {1: "w1 w2 w3 w1", 2: prose(20), 3: "One àb word", 4: "absent words", 5: "...", 6: "x" * 50_000}
    queried = spark.createDataFrame([*items.items(), (1, "w3 W1"), (7, None)], "item_id long, text string")
    found = lexical_search.rank_documents(documents(texts, bag="b", m="m", hash="h"), queried, best=5, part_words=part_words)
    assert sorted((r.item_id, r["rank"], r.doc_id, r.score) for r in found.collect()) == plain(texts, items, 5)


def test_repeated_rows_and_rows_without_id(spark, documents):
    docs = documents(["apple pie", "apple pie", "pie apple", "apple pie", "pear"], ids=[4, None, 2, 2, 1])
    items = spark.createDataFrame([(None, "apple"), ("b", "PIE!")], "item_id string, text string")
    found = lexical_search.rank_documents(docs, items).collect()
    assert sorted((r.item_id or "", r["rank"], r.doc_id) for r in found) == [(i, k, d) for i in ("", "b") for k, d in enumerate([2, 2, 4, None], 1)]


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert lexical_search.rank_documents(documents([]), items).collect() == []
    assert lexical_search.rank_documents(documents(["word"]), items.limit(0)).collect() == []
