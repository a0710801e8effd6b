"""Jobs over the listing scrapes: cleaning, de-duplication, history, hosts."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions import currency_to_int
from rentlens.operators.cleaning import cast_by_dictionary
from rentlens.operators.listings import (
    CLEAN_SUMMARY_COLUMNS,
    ENTIRE_HOME,
    clean_listing_rows,
    distinct_snapshots,
    per_scrape,
    scrape_dates,
)
from rentlens.operators.stats import approx_distinct, compare_shapes, count_while_writing
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.sinks import write_table
from rentlens.sources.tables import DICTIONARY, LISTINGS
from rentlens.sources.versioned import publish_version, read_current, read_groups, replace_groups, upsert_latest

SNAPSHOT_SUMMARY_COLUMNS = ("id", "scrape_id", "last_scraped", "host_id", "name", "price", "latitude", "review_scores_rating")
CURRENT_SUMMARY_COLUMNS = (
    "id",
    "scrape_id",
    "last_scraped",
    "host_id",
    "name",
    "room_type",
    "price",
    "latitude",
    "number_of_reviews",
)


_LOG = logging.getLogger(__name__)


def listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, LISTINGS)


def check_stored(written: Observation, n_columns: int, stored: DataFrame) -> None:
    """Log the row and column counts of what was written and what is stored, and fail if they differ."""
    shapes = compare_shapes(written, n_columns, stored)
    for stage, (n_rows, n_columns) in shapes.items():
        _LOG.info("clean listings, %s: %d rows, %d columns", stage, n_rows, n_columns)
    if shapes["written"] != shapes["read_back"]:
        raise RuntimeError(f"clean listing table changed on storage: {shapes}")


def clean_listings(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the clean listing table and check it by reading it back.

    Writes all 61 clean columns as the newest version of the table at
    ``output`` (readers of :func:`read_clean_listings` then see it in place of
    any earlier output; nothing earlier is deleted), reads it back and
    compares row and column counts of both sides, which it logs; a mismatch fails the job.
    Returns the stored table's summary columns.
    """
    cleaned, written = count_while_writing(clean_listing_rows(listings(spark, data_dir)))
    stored = publish_version(cleaned, output or fresh_dir(spark, "clean_listings"))
    check_stored(written, len(cleaned.columns), stored)
    return stored.select(*CLEAN_SUMMARY_COLUMNS)


def store_listings_by_run(raw: DataFrame, store: str) -> None:
    """Clean a delivery of raw listings and put it into a store kept by scrape run.

    Every run in the delivery replaces all that the store holds of it; the files of
    other runs are not touched.  Delivering the same rows again changes nothing.
    """
    replace_groups(clean_listing_rows(raw), store, "scrape_id")


def read_listing_store(spark: SparkSession, store: str, runs: Collection[int] | None = None) -> DataFrame | None:
    """The stored listings, or those of some runs, for which only their files are opened."""
    return read_groups(spark, store, runs)


def read_clean_listings(spark: SparkSession, output: str) -> DataFrame | None:
    """The newest published clean listing table at ``output``."""
    return read_current(spark, output)


def dedupe_listing_snapshots(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the listing table with repeated scrape rows removed (all 75 columns)."""
    unique = distinct_snapshots(listings(spark, data_dir))
    stored = write_table(unique, output or fresh_dir(spark, "distinct_snapshots"))
    return stored.select(*SNAPSHOT_SUMMARY_COLUMNS)


def current_listings(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Upsert every scrape into the current-listing table keyed by id.

    Each id keeps its row with the greatest ``(last_scraped, scrape_id)``.
    Applying rows already applied changes nothing, so a rerun after a stop
    is safe.  Returns the stored table's summary columns.
    """
    stored = upsert_latest(listings(spark, data_dir), target or fresh_dir(spark, "current_listings"))
    return stored.select(*CURRENT_SUMMARY_COLUMNS)


def late_scrape_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stamped on a date other than their scrape run's usual date.

    A run's date is the ``last_scraped`` value most of its distinct rows
    carry; ``days_late`` is negative for rows stamped earlier.
    """
    rows = distinct_snapshots(listings(spark, data_dir).select("id", "scrape_id", "last_scraped"))
    dates = scrape_dates(rows)
    return (
        rows.withColumn("scrape_date", per_scrape(dates, "scrape_date"))
        .where(F.col("last_scraped") != F.col("scrape_date"))
        .select(
            "id",
            "scrape_id",
            "last_scraped",
            "scrape_date",
            F.datediff("last_scraped", "scrape_date").alias("days_late"),
        )
    )


def scrape_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape run: rows, listings, repeated rows, late rows, missing price or coordinates.

    Repeated rows agree on ``(id, scrape_id)``, so within a run the number of
    distinct rows equals the number of distinct ids.
    """
    rows = listings(spark, data_dir).select("id", "scrape_id", "last_scraped", "price", "latitude", "longitude")
    dates = scrape_dates(rows)
    flagged = rows.where(F.col("scrape_id").isNotNull()).withColumn("scrape_date", per_scrape(dates, "scrape_date"))
    return flagged.groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("id").alias("n_listings"),
        (F.count(F.lit(1)) - F.count_distinct("id")).alias("n_repeats"),
        F.count_if(F.col("last_scraped") != F.col("scrape_date")).alias("n_late"),
        F.count_if(F.col("price").isNull()).alias("n_no_price"),
        F.count_if(F.col("latitude").isNull() | F.col("longitude").isNull()).alias("n_no_coordinates"),
    )


def _priced_history(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_snapshots(listings(spark, data_dir).select("id", "scrape_id", "last_scraped", "price"))
    return rows.withColumn("price", currency_to_int("price"))


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods of unchanged price per listing, with the dates each began and ended.

    Windows are partitioned by listing id, so each task holds a listing's few
    scrape rows; no key is hot.
    """
    rows = _priced_history(spark, data_dir)
    by_time = Window.partitionBy("id").orderBy("last_scraped", "scrape_id")
    starts = rows.withColumn(
        "_new", F.when(F.lag("price").over(by_time).eqNullSafe(F.col("price")), 0).otherwise(1)
    ).withColumn("_new", F.when(F.row_number().over(by_time) == 1, 1).otherwise(F.col("_new")))
    periods = starts.withColumn("_period", F.sum("_new").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    grouped = periods.groupBy("id", "_period").agg(
        F.min("last_scraped").alias("valid_from"),
        F.first("price").alias("price"),
        F.count(F.lit(1)).cast("int").alias("n_scrapes"),
    )
    nxt = Window.partitionBy("id").orderBy("_period")
    return grouped.select(
        "id",
        "valid_from",
        F.lead("valid_from").over(nxt).alias("valid_to"),
        "price",
        "n_scrapes",
    )


def price_change_between_scrapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listing row's price change since the same listing's previous scrape."""
    rows = _priced_history(spark, data_dir)
    by_time = Window.partitionBy("id").orderBy("last_scraped", "scrape_id")
    with_prev = rows.withColumns(
        {
            "prev_price": F.lag("price").over(by_time),
            "prev_last_scraped": F.lag("last_scraped").over(by_time),
            "_pos": F.row_number().over(by_time),
        }
    )
    change = F.try_divide(F.col("price").cast("double"), F.col("prev_price").cast("double")) - 1
    return with_prev.where(F.col("_pos") > 1).select(
        "id",
        "scrape_id",
        "last_scraped",
        "price",
        "prev_price",
        "prev_last_scraped",
        F.when(F.col("prev_price") != 0, change).alias("change"),
    )


def listing_turnover_per_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scrape run: live listings, first appearances, and listings gone since the previous run."""
    rows = listings(spark, data_dir).select("scrape_id", "id", "last_scraped")
    pairs = rows.select("scrape_id", "id").distinct()
    runs = rows.groupBy("scrape_id").agg(F.min("last_scraped").alias("scrape_date"))
    # The run list has one row per scrape run, so ordering it needs no partitioning.
    order = Window.orderBy("scrape_id")
    following = runs.select("scrape_id", F.lead("scrape_id").over(order).alias("next_id"))
    carried = pairs.select("id", per_scrape(following, "next_id").alias("scrape_id")).where(F.col("scrape_id").isNotNull())
    gone = carried.join(pairs, ["id", "scrape_id"], "left_anti").groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("n_gone")
    )
    first_seen = pairs.groupBy("id").agg(F.min("scrape_id").alias("scrape_id")).groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("n_new")
    )
    live = pairs.groupBy("scrape_id").agg(F.count(F.lit(1)).alias("n_listings"))
    return (
        runs.join(live, "scrape_id")
        .join(first_seen, "scrape_id", "left")
        .join(gone, "scrape_id", "left")
        .select(
            "scrape_id",
            "scrape_date",
            "n_listings",
            F.coalesce("n_new", F.lit(0)).alias("n_new"),
            F.coalesce("n_gone", F.lit(0)).alias("n_gone"),
        )
    )


def listing_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings first seen in one scrape run are live in each later run.

    The runs of a listing are gathered as a set, which holds at most one entry
    per run, so the listing rows are shuffled once.  A cohort has a row for
    every run from its own on, also where none of its listings is left.
    """
    rows = listings(spark, data_dir).select("id", "scrape_id")
    seen = rows.groupBy("id").agg(F.collect_set("scrape_id").alias("_runs"))
    live = (
        seen.select(F.array_min("_runs").alias("cohort_scrape_id"), F.explode("_runs").alias("scrape_id"))
        .groupBy("cohort_scrape_id", "scrape_id")
        .agg(F.count(F.lit(1)).alias("n_live"))
    )
    runs = rows.agg(F.sort_array(F.collect_set("scrape_id"))).scalar()
    cohorts = live.where(F.col("cohort_scrape_id") == F.col("scrape_id")).select(
        "cohort_scrape_id", F.col("n_live").alias("n_started"), runs.alias("_runs")
    )
    own = F.array_position("_runs", F.col("cohort_scrape_id")).cast("int")
    later = F.slice("_runs", own, F.size("_runs"))
    grid = cohorts.select("cohort_scrape_id", "n_started", F.posexplode(later).alias("runs_later", "scrape_id"))
    n_live = F.coalesce("n_live", F.lit(0))
    return grid.join(live, ["cohort_scrape_id", "scrape_id"], "left").select(
        "cohort_scrape_id",
        "scrape_id",
        "runs_later",
        "n_started",
        n_live.alias("n_live"),
        (n_live / F.col("n_started")).alias("retention"),
    )


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per host: listings, rows, entire homes, first and last scrape dates, mean price.

    Grouping by host aggregates partially on every task before the shuffle,
    so a host holding a large share of all rows does not overload one task.
    """
    rows = distinct_snapshots(
        listings(spark, data_dir).select("id", "scrape_id", "host_id", "room_type", "last_scraped", "price")
    )
    return rows.groupBy("host_id").agg(
        F.count_distinct("id").alias("n_listings"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(F.col("room_type") == ENTIRE_HOME, F.col("id"))).alias("n_entire"),
        F.min("last_scraped").alias("first_scraped"),
        F.max("last_scraped").alias("last_scraped"),
        F.avg(currency_to_int("price")).alias("mean_price"),
    )


def top_hosts_by_listings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most listings in the latest scrape run."""
    rows = listings(spark, data_dir).select("scrape_id", "host_id", "id")
    latest = rows.agg(F.max("scrape_id").alias("_latest"))
    counts = (
        rows.join(latest, rows["scrape_id"] == latest["_latest"])
        .groupBy("host_id")
        .agg(F.count_distinct("id").alias("n_listings"))
    )
    top = counts.orderBy(F.desc("n_listings"), F.asc("host_id")).limit(k)
    # At most k rows remain, so a global ordering window is cheap here.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("n_listings"), F.asc("host_id"))))
    return ranked.select("host_id", "n_listings", F.col("rank").cast("int").alias("rank"))


def amenity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many listings offer each amenity per scrape run.

    A listing's rows of one run meet before their lists are taken apart, so the
    lists are shuffled as they are stored and not as a row per amenity.  The
    rows are copies, so a set holds one list, however many they are.
    """
    rows = listings(spark, data_dir).select("scrape_id", "id", "amenities").where(F.col("amenities").isNotNull())
    offers = rows.groupBy("scrape_id", "id").agg(F.collect_set("amenities").alias("_lists"))
    # Lists that cannot be read give NULL and are left out.
    items = F.array_compact(F.transform("_lists", lambda text: F.from_json(text, "array<string>")))
    exploded = offers.select("scrape_id", "id", F.explode(F.array_distinct(F.flatten(items))).alias("amenity")).where(
        F.col("amenity").isNotNull()
    )
    return exploded.groupBy("scrape_id", "amenity").agg(F.count("id").alias("n_listings"))


def approx_distinct_listings_per_scrape(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Estimated distinct listings per scrape run.

    A HyperLogLog sketch with ``2**lg_k`` buckets (about 0.4% standard error
    at the default) is built per task and merged, so a run of any size costs
    a fixed few kilobytes per group; small runs are counted exactly.
    """
    rows = listings(spark, data_dir).select("scrape_id", "id")
    return rows.groupBy("scrape_id").agg(approx_distinct("id", lg_k).alias("n_listings"))


def type_listings_by_dictionary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the listing table typed by the data dictionary (all 75 columns)."""
    typed = cast_by_dictionary(listings(spark, data_dir), read_table(spark, data_dir, DICTIONARY))
    stored = write_table(typed, output or fresh_dir(spark, "typed_listings"))
    return stored.select(
        "id",
        "scrape_id",
        "host_id",
        "host_is_superhost",
        "host_has_profile_pic",
        "host_identity_verified",
        "host_listings_count",
        "host_total_listings_count",
        "has_availability",
        "instant_bookable",
        "price",
    )
