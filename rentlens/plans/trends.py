"""Quarterly nightly-price lines over the clean listing table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions import currency_to_int
from rentlens.operators.listings import clean_listing_rows, per_scrape
from rentlens.operators.stats import mean_or_zero
from rentlens.sources import read_table
from rentlens.sources.tables import LISTINGS


def quarter_start(c: Column | str) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "quarter")


def price_trend_rows(clean: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean price per quarter (and keys), over all rows and over entire homes.

    A group with no qualifying price reports 0.0.
    """
    entire = F.when(F.col("room_type").contains("Entire"), F.col("price"))
    return (
        clean.select(*keys, quarter_start("last_scraped").alias("snapshot"), "price", "room_type")
        .groupBy(*keys, "snapshot")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            mean_or_zero(F.col("price")).alias("avg_price"),
            mean_or_zero(entire).alias("avg_price_entire"),
        )
    )


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average nightly price per quarterly snapshot, overall and for entire homes."""
    clean = clean_listing_rows(read_table(spark, data_dir, LISTINGS))
    return price_trend_rows(clean).select("snapshot", "avg_price", "avg_price_entire")


def price_trend_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarterly price lines for each listing neighbourhood name."""
    clean = clean_listing_rows(read_table(spark, data_dir, LISTINGS))
    return price_trend_rows(clean, ("neighbourhood_cleansed",)).select(
        "neighbourhood_cleansed", "snapshot", "n_rows", "avg_price", "avg_price_entire"
    )


def matched_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like-for-like price index: price changes of listings priced in two runs in a row.

    Listings that arrive or leave between two runs do not count, so the index
    follows prices and not the mix of listings.  It starts at 100 and is
    multiplied by each run's geometric mean of the price ratios; a run that
    shares no priced listing with the run before keeps the index.
    """
    rows = read_table(spark, data_dir, LISTINGS).select("id", "scrape_id", currency_to_int("price").alias("price"))
    # One row per scrape run, so ordering the runs needs no partitioning.
    order = Window.orderBy("scrape_id")
    runs = rows.select("scrape_id").where(F.col("scrape_id").isNotNull()).distinct()
    following = runs.select("scrape_id", F.lead("scrape_id").over(order).alias("next_id"))
    priced = rows.where(F.col("price") > 0).distinct()
    carried = priced.select(
        "id", per_scrape(following, "next_id").alias("scrape_id"), F.col("price").alias("_earlier")
    ).where(F.col("scrape_id").isNotNull())
    changes = priced.join(carried, ["id", "scrape_id"]).groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("n_matched"), F.avg(F.ln(F.col("price") / F.col("_earlier"))).alias("_log")
    )
    so_far = F.sum(F.coalesce("_log", F.lit(0.0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    return runs.join(changes, "scrape_id", "left").select(
        "scrape_id",
        F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
        F.exp("_log").alias("price_ratio"),
        (F.lit(100.0) * F.exp(so_far)).alias("price_index"),
    )
