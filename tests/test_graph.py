"""Connected components of made-up graphs."""

from rentlens.operators import graph
from rentlens.operators.graph import components


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7)]
    found = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 150)}}


def test_components_of_a_long_chain_take_few_rounds(spark, monkeypatch):
    rounds = []
    store = graph.write_table
    monkeypatch.setattr(graph, "write_table", lambda df, path: rounds.append(path) or store(df, path))
    chain = spark.range(1000).selectExpr("id AS u", "id + 1 AS v")
    assert {r.root for r in components(chain).select("root").distinct().collect()} == {0}
    assert sum("node_map" in path for path in rounds) <= 25


def test_stars_take_two_rounds(spark, monkeypatch):
    rounds = []
    store = graph.write_table
    monkeypatch.setattr(graph, "write_table", lambda df, path: rounds.append(path) or store(df, path))
    found = components(spark.range(1, 200).selectExpr("id AS u", "100L AS v"))
    assert {r.root for r in found.select("root").distinct().collect()} == {1}
    assert sum("node_map" in path for path in rounds) <= 2


def test_no_edges(spark):
    assert components(spark.createDataFrame([(3, 3)], "u long, v long")).collect() == []
