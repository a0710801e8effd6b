"""Short-term rental market measures per map region, matched by neighbourhood name.

A listing row belongs to every region whose ``listing`` crosswalk list names
its ``neighbourhood_cleansed`` exactly.  The crosswalk is small and joined
by hash, so a neighbourhood holding a large share of the rows costs no
shuffle skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.crosswalk import crosswalk_join
from rentlens.operators.stats import approx_distinct
from rentlens.operators.listings import distinct_snapshots
from rentlens.sources import read_table
from rentlens.sources.tables import ALIASES, LISTINGS


def _regional_rows(spark: SparkSession, data_dir: str, columns: list[str], dedupe: bool = True) -> DataFrame:
    rows = read_table(spark, data_dir, LISTINGS).select("id", "scrape_id", "neighbourhood_cleansed", *columns)
    if dedupe:
        rows = distinct_snapshots(rows)
    return crosswalk_join(rows, read_table(spark, data_dir, ALIASES), "neighbourhood_cleansed", "listing")


def availability_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings, mean yearly availability and reviews in the last year per region and run."""
    rows = _regional_rows(spark, data_dir, ["availability_365", "number_of_reviews_ltm"])
    return rows.groupBy("region_name", "scrape_id").agg(
        F.count_distinct("id").alias("n_listings"),
        F.avg("availability_365").alias("mean_availability_365"),
        F.sum(F.coalesce(F.col("number_of_reviews_ltm"), F.lit(0))).cast("bigint").alias("reviews_ltm"),
    )


def license_status_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings with a registration number, exempt, or missing a license, per region and run."""
    rows = _regional_rows(spark, data_dir, ["license"])
    text = F.trim(F.col("license"), F.lit(" \t\r\n"))
    missing = text.isNull() | (text == "")
    exempt = ~missing & (F.lower(text) == "exempt")
    return rows.groupBy("region_name", "scrape_id").agg(
        F.count_distinct("id").alias("n_listings"),
        F.count_distinct(F.when(~missing & ~exempt, F.col("id"))).alias("n_licensed"),
        F.count_distinct(F.when(exempt, F.col("id"))).alias("n_exempt"),
        F.count_distinct(F.when(missing, F.col("id"))).alias("n_missing"),
    )


def room_type_mix_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings of each room type per region and run."""
    rows = _regional_rows(spark, data_dir, ["room_type"], dedupe=False)
    return rows.groupBy("region_name", "scrape_id", "room_type").agg(F.count_distinct("id").alias("n_listings"))


def superhost_share_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of listings run by superhosts per region and run."""
    rows = _regional_rows(spark, data_dir, ["host_is_superhost"], dedupe=False)
    grouped = rows.groupBy("region_name", "scrape_id").agg(
        F.count_distinct("id").alias("n_listings"),
        F.count_distinct(F.when(F.col("host_is_superhost") == "t", F.col("id"))).alias("n_superhost"),
    )
    return grouped.withColumn("share", F.col("n_superhost") / F.col("n_listings"))


def host_concentration_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a region's listings held by its largest host, per run.

    Counting per (region, run, host) first leaves one small row per host,
    so the final choice of the top host never sees raw listing rows.
    """
    rows = _regional_rows(spark, data_dir, ["host_id"], dedupe=False)
    per_host = rows.groupBy("region_name", "scrape_id", "host_id").agg(F.count_distinct("id").alias("n"))
    # A (listing, run) pair has one host, so per-host counts add up to the listings.
    top = per_host.groupBy("region_name", "scrape_id").agg(
        F.max_by(F.struct("host_id", "n"), F.struct(F.col("n"), -F.col("host_id"))).alias("top"),
        F.sum("n").alias("n_listings"),
    )
    return top.select(
        "region_name",
        "scrape_id",
        "n_listings",
        F.col("top.host_id").alias("top_host_id"),
        F.col("top.n").alias("top_host_listings"),
        (F.col("top.n") / F.col("n_listings")).alias("top_share"),
    )


def approx_distinct_hosts_by_region(spark: SparkSession, data_dir: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct hosts per region and run (HyperLogLog, about 0.8% standard error)."""
    rows = _regional_rows(spark, data_dir, ["host_id"], dedupe=False)
    return rows.groupBy("region_name", "scrape_id").agg(approx_distinct("host_id", lg_k).alias("n_hosts"))
