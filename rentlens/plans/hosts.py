"""Operators behind several host accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.graph import components
from rentlens.sources import read_table
from rentlens.sources.tables import LISTINGS


def license_networks(listings: DataFrame) -> DataFrame:
    """Hosts linked, directly or through others, by using the same license number.

    One row per such host: ``host_id``, ``network_id`` (the network's smallest host),
    ``n_hosts`` and ``n_listings``, the distinct listings of all the network's hosts.
    Each number links its hosts to the smallest of them, so a number used by many
    hosts gives one link for each, not one for each pair.
    """
    number = F.regexp_replace("license", r"(?U)^\s+|\s+$", "")
    used = listings.where(F.col("host_id").isNotNull()).select("host_id", number.alias("number")).where("number != '' AND lower(number) != 'exempt'").distinct()
    smallest = used.groupBy("number").agg(F.min("host_id").alias("v"))
    members = components(used.join(smallest, "number").select(F.col("host_id").alias("u"), "v"))
    members = members.select(F.col("node").alias("host_id"), F.col("root").alias("network_id"))
    owned = listings.select("host_id", "id").distinct().join(members, "host_id")
    sizes = owned.groupBy("network_id").agg(F.count_distinct("host_id").alias("n_hosts"), F.count_distinct("id").alias("n_listings"))
    return members.join(sizes, "network_id").select("host_id", "network_id", "n_hosts", "n_listings")


def host_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Networks of hosts that share license numbers."""
    return license_networks(read_table(spark, data_dir, LISTINGS).select("host_id", "id", "license"))
