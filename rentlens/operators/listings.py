"""Listing-table operators: cleaning, de-duplication, scrape dates, latest rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.functions import currency_to_int
from rentlens.operators.cleaning import (
    LISTING_EMPTY_OR_COPIED,
    LISTING_FREE_TEXT,
    drop_columns,
    drop_columns_matching,
    fill_nulls_by_type,
)

LISTING_KEY = ("id", "scrape_id")
ENTIRE_HOME = "Entire home/apt"

# Columns a caller sees of the clean listing table.
CLEAN_SUMMARY_COLUMNS = (
    "id",
    "scrape_id",
    "last_scraped",
    "host_id",
    "host_response_rate",
    "neighbourhood_cleansed",
    "latitude",
    "bedrooms",
    "review_scores_rating",
    "first_review",
    "price",
)


def clean_listing_rows(raw: DataFrame) -> DataFrame:
    """The clean listing table: one row per input row, repeats kept.

    Drops link and picture columns, long free text and columns that are
    empty or copied (61 of 75 remain, in order), fills NULL numbers with -1
    and NULL text with ``'Null'`` (dates stay NULL), and turns the price
    text into a truncated int, NULL when it is missing or not a number.
    """
    kept = drop_columns(drop_columns_matching(raw), LISTING_FREE_TEXT + LISTING_EMPTY_OR_COPIED)
    # A missing price is filled with 'Null' like any text, which then parses to NULL.
    return fill_nulls_by_type(kept).withColumn("price", currency_to_int("price"))


def clean_listing_schema(raw_schema: T.StructType) -> T.StructType:
    """Schema of :func:`clean_listing_rows` for a raw schema, without running Spark."""
    dropped = set(LISTING_FREE_TEXT + LISTING_EMPTY_OR_COPIED)
    fields = []
    for f in raw_schema.fields:
        if "url" in f.name or "pic" in f.name or f.name in dropped:
            continue
        if f.name == "price":
            fields.append(T.StructField("price", T.IntegerType(), True))
        else:
            fields.append(T.StructField(f.name, f.dataType, True))
    return T.StructType(fields)


def distinct_snapshots(df: DataFrame) -> DataFrame:
    """Collapse exact repeats of scrape rows (NULL equal to NULL).

    A hash aggregate on all columns collapses copies within each task
    before the shuffle, so even a group of copies holding a large share of
    the rows reaches the final step as a handful of partial rows.  It is also
    faster than keeping the first row per ``(id, scrape_id)``, which needs a
    sort because its text buffers are not fixed-width.
    """
    return df.distinct()


def scrape_dates(df: DataFrame) -> DataFrame:
    """``(scrape_id, scrape_date)``: the ``last_scraped`` most rows of a scrape carry.

    Ties go to the earliest date.  Counting per (scrape, date) first keeps
    the final step tiny whatever the size of a scrape.
    """
    per_date = df.groupBy("scrape_id", "last_scraped").agg(F.count(F.lit(1)).alias("n"))
    best = F.max_by(F.col("last_scraped"), F.struct(F.col("n"), -F.unix_date("last_scraped")))
    return per_date.groupBy("scrape_id").agg(best.alias("scrape_date"))


def per_scrape(values: DataFrame, column: str) -> Column:
    """Look up ``column`` of ``values``, a table of one row per scrape run, by ``scrape_id``.

    Runs are few, so their values fit one map; rows are not shuffled to join them.
    """
    entries = F.map_from_entries(F.collect_list(F.struct("scrape_id", column)))
    found = values.where(F.col("scrape_id").isNotNull()).select(entries).scalar()
    return F.try_element_at(found, F.col("scrape_id"))


def latest_per_listing(df: DataFrame) -> DataFrame:
    """One row per ``id``: the row with the greatest ``(last_scraped, scrape_id)``.

    The choice is a maximum, so it is order-free and idempotent: feeding the
    same rows again, in any order or batch, gives the same table.
    """
    cols = df.columns
    order = F.struct(F.col("last_scraped"), F.col("scrape_id"))
    best = F.max_by(F.struct(*cols), order)
    return df.groupBy("id").agg(best.alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in cols])
