"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.sources.sinks import write_table
from rentlens.sources.storage import fresh_dir


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``u``, ``v``) with the smallest node it can reach.

    Returns ``node`` and ``root``.  Each round ranks the nodes, maps each to the
    lowest-ranked of itself and its neighbours and contracts the edges by that map,
    until no edge is left.  Two rounds ranked by the nodes themselves contract every
    star.  Later ranks are random, so that about half of the nodes go in each round,
    also on long chains.  All steps are joins and grouped minima with map-side
    aggregation, so a node with very many edges is no burden for one task.
    """
    def store(df: DataFrame, label: str) -> DataFrame:
        return write_table(df, fresh_dir(df.sparkSession, label))

    edges = store(edges.where("u != v").distinct(), "edges")
    labels, turn = None, 0
    while not edges.isEmpty():

        def ranked(node: str, turn: int = turn) -> Column:
            rank = F.lit(0).cast("long") if turn < 2 else F.xxhash64(F.lit(turn), node)
            return F.struct(rank.alias("rank"), F.col(node).alias("node"))

        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min(ranked("v")).alias("near"))
        step = store(lowest.select("u", F.least(ranked("u"), "near").getField("node").alias("to")), "node_map")
        if labels is None:
            labels = step.select(F.col("u").alias("node"), F.col("to").alias("root"))
        else:
            moved = labels.join(step, labels["root"] == step["u"], "left").select("node", F.coalesce("to", "root").alias("root"))
            labels = store(moved, "node_labels")
        left, right = step.select("u", F.col("to").alias("u_to")), step.select(F.col("u").alias("v"), F.col("to").alias("v_to"))
        joined = edges.join(left, "u").join(right, "v").select(F.col("u_to").alias("u"), F.col("v_to").alias("v"))
        edges = store(joined.where("u != v").distinct(), "edges")
        turn += 1
    if labels is None:
        return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    smallest = labels.groupBy("root").agg(F.min("node").alias("smallest"))
    return labels.join(smallest, "root").select("node", F.col("smallest").alias("root"))
