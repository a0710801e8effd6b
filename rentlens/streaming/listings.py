"""Listing jobs kept up to date as scrape rows stream in.

Each job reads new listing files from a folder and, once caught up, gives
the same result as its batch counterpart over all rows seen so far.  Each
run processes what has arrived and stops; ``max_files_per_trigger`` splits a
large backlog into several bounded micro-batches, each committed on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.listings import CLEAN_SUMMARY_COLUMNS, LISTING_KEY, clean_listing_rows
from rentlens.operators.spatial import points_in_regions, region_geometries
from rentlens.plans.listings import CURRENT_SUMMARY_COLUMNS, SNAPSHOT_SUMMARY_COLUMNS
from rentlens.plans.trends import quarter_start
from rentlens.sources import read_table
from rentlens.sources.tables import SHAPES
from rentlens.sources.versioned import read_current, upsert_latest
from rentlens.streaming.common import latest_batch, listing_stream, run_until_caught_up, stream_dirs, write_batch


def clean_listings_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Append cleaned 61-column rows to a table as scrape rows arrive.

    Cleaning is row by row, so the stream needs no state; Spark's file sink
    commits each batch once, and a restart resumes from the checkpoint.
    Returns the table's summary columns.
    """
    out, ckpt = stream_dirs(spark, "clean_listings_stream", output, checkpoint)
    rows = source if source is not None else listing_stream(spark, data_dir, glob, max_files_per_trigger=max_files_per_trigger)
    query = (
        clean_listing_rows(rows)
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", ckpt)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(out).select(*CLEAN_SUMMARY_COLUMNS)


def dedupe_listings_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Append the first copy of every ``(id, scrape_id)`` as scrape rows arrive.

    Seen pairs live in the streaming state store, saved with each batch, so a
    repeat arriving any time later, even after a restart, is still dropped.
    The state holds one small key per listing row; on a cluster a disk-backed
    state store keeps it out of executor memory.
    """
    out, ckpt = stream_dirs(spark, "dedupe_listings_stream", output, checkpoint)
    rows = source if source is not None else listing_stream(spark, data_dir, glob, max_files_per_trigger=max_files_per_trigger)
    query = (
        rows.dropDuplicates(list(LISTING_KEY))
        .writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", ckpt)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    return spark.read.parquet(out).select(*SNAPSHOT_SUMMARY_COLUMNS)


def current_listings_stream(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    checkpoint: str | None = None,
    source: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Upsert every arriving scrape row into the current-listing table keyed by id.

    Each batch keeps, per id, the greater of the stored row and the new rows
    by ``(last_scraped, scrape_id)``; a row arriving after a later row of the
    same id never replaces it, and replaying a batch changes nothing.
    """
    out, ckpt = stream_dirs(spark, "current_listings_stream", target, checkpoint)
    rows = source if source is not None else listing_stream(spark, data_dir, glob, max_files_per_trigger=max_files_per_trigger)
    query = (
        rows.writeStream.foreachBatch(lambda df, _: upsert_latest(df, out))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    current = read_current(spark, out)
    if current is None:
        return spark.createDataFrame([], rows.select(*CURRENT_SUMMARY_COLUMNS).schema)
    return current.select(*CURRENT_SUMMARY_COLUMNS)


def listings_per_region_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Running count of listing rows strictly inside each region.

    The regions are a static table joined to the stream; running counts per
    region live in the state store, and each batch writes the full count
    table (one row per region) under its batch id.  Regions without points
    read as 0.
    """
    out, ckpt = stream_dirs(spark, "listings_per_region_stream", output, checkpoint)
    geoms = region_geometries(read_table(spark, data_dir, SHAPES))
    rows = source if source is not None else listing_stream(spark, data_dir, glob, max_files_per_trigger=max_files_per_trigger)
    points = rows.select("latitude", "longitude")
    counts = points_in_regions(points, geoms).groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    latest = latest_batch(spark, out)
    regions = geoms.select("region")
    if latest is None:
        return regions.select("region", F.lit(0).cast("bigint").alias("n"))
    return regions.join(latest, "region", "left").select("region", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def price_trend_stream(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    checkpoint: str | None = None,
    source: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Quarterly average price lines kept up to date as rows stream in.

    Quarters are few, so their running sums stay in the state store without a
    watermark, and a late row still counts in its own quarter.
    """
    out, ckpt = stream_dirs(spark, "price_trend_stream", output, checkpoint)
    rows = source if source is not None else listing_stream(spark, data_dir, glob, max_files_per_trigger=max_files_per_trigger)
    clean = clean_listing_rows(rows)
    entire = F.when(F.col("room_type").contains("Entire"), F.col("price"))
    sums = clean.groupBy(quarter_start("last_scraped").alias("snapshot")).agg(
        F.sum("price").alias("price_sum"),
        F.count("price").alias("price_n"),
        F.sum(entire).alias("entire_sum"),
        F.count(entire).alias("entire_n"),
    )
    query = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    latest = latest_batch(spark, out)
    if latest is None:
        return spark.createDataFrame([], "snapshot date, avg_price double, avg_price_entire double")

    def mean(total: str, n: str):
        return F.when(F.col(n) > 0, F.col(total) / F.col(n)).otherwise(F.lit(0.0))

    return latest.select(
        "snapshot", mean("price_sum", "price_n").alias("avg_price"), mean("entire_sum", "entire_n").alias("avg_price_entire")
    )
