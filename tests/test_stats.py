"""Correlations and percentiles against brute force on made-up numbers."""

import math
import random

import pytest
from pyspark.sql import functions as F

from rentlens.operators.stats import correlation_matrix, nearest_rank


def _pearson(pairs):
    pairs = [(x, y) for x, y in pairs if x is not None and y is not None]
    if len(pairs) < 2:
        return None
    mx = sum(p[0] for p in pairs) / len(pairs)
    my = sum(p[1] for p in pairs) / len(pairs)
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    if sxx == 0 or syy == 0:
        return None
    return sxy / math.sqrt(sxx * syy)


def test_correlation_matrix_pairwise_nulls_and_constants(spark):
    rng = random.Random(7)
    rows = []
    for i in range(60):
        a = rng.uniform(0, 5)
        rows.append((a, a * 0.5 + rng.uniform(0, 1) if i % 7 else None, 3.0, rng.choice([None, rng.uniform(0, 5)])))
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    cols = ["a", "b", "c", "d"]
    got = {(r["x"], r["y"]): r["corr"] for r in correlation_matrix(df, cols).collect()}
    assert len(got) == 16
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            expected = _pearson([(r[i], r[j]) for r in rows])
            if expected is None:
                assert got[(x, y)] is None, (x, y)
            else:
                assert got[(x, y)] == pytest.approx(expected, abs=1e-9), (x, y)


def test_many_columns_in_groups(spark):
    rng = random.Random(2)
    names = [f"c{i}" for i in range(40)]
    rows = []
    for i in range(300):
        base = rng.gauss(0, 1)
        values = [None if rng.random() < 0.2 else 1e6 + base * (k % 5) + rng.gauss(0, 1) for k in range(39)]
        rows.append((["a", "b", None][i % 3], *values, 0.5 if i % 3 else float(i)))
    df = spark.createDataFrame(rows, "g string, " + ", ".join(f"{c} double" for c in names)).repartition(5)
    found = {(r["g"], r["x"], r["y"]): r["corr"] for r in correlation_matrix(df, names, keys=["g"]).collect()}
    assert len(found) == 3 * 40 * 40
    for g in ("a", "b", None):
        own = [r[1:] for r in rows if r[0] == g]
        for i, j in [(0, 1), (4, 9), (9, 4), (7, 7), (3, 39), (39, 39), (20, 38)]:
            expected = _pearson([(r[i], r[j]) for r in own])
            assert found[g, names[i], names[j]] == (None if expected is None else pytest.approx(expected, abs=1e-8))


def test_no_rows_give_no_correlations(spark):
    empty = spark.createDataFrame([], "a double, b int")
    assert [r["corr"] for r in correlation_matrix(empty, ["a", "b"]).collect()] == [None] * 4


def test_nearest_rank_matches_definition(spark):
    rng = random.Random(3)
    rows = [(g, rng.randint(20, 400)) for g in range(5) for _ in range(rng.randint(1, 50))]
    rows += [(9, 100)]
    df = spark.createDataFrame(rows, "g int, price int")
    got = {
        r["g"]: (r["p50"], r["p90"])
        for r in df.groupBy("g").agg(nearest_rank("price", 0.5).alias("p50"), nearest_rank("price", 0.9).alias("p90")).collect()
    }
    for g in {r[0] for r in rows}:
        values = sorted(p for gg, p in rows if gg == g)
        n = len(values)
        assert got[g] == (values[math.ceil(0.5 * n) - 1], values[math.ceil(0.9 * n) - 1])
