"""Jobs that place listings inside boundary regions by their coordinates.

Regions are the current features of the boundary files (the later feature
of a repeated name wins).  Containment is strict and planar: points on an
edge or vertex, or in a hole, are outside.  See
:mod:`rentlens.operators.spatial` for how the join avoids pairing every
point with every region.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import currency_to_int
from rentlens.operators.crosswalk import crosswalk_join
from rentlens.operators.listings import distinct_snapshots
from rentlens.operators.overlaps import overlapping_regions
from rentlens.operators.spatial import (
    RegionIndex,
    count_containing,
    current_features,
    nearest_region,
    points_in_regions,
    polygon_area,
    region_geometries,
)
from rentlens.operators.stats import nearest_rank
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.sinks import read_json_map, write_json_map
from rentlens.sources.tables import ALIASES, LISTINGS, SHAPES


def regions(spark: SparkSession, data_dir: str, cell_size: float | None = None) -> RegionIndex:
    """The current regions indexed for point matching (grid chosen from the data)."""
    return region_geometries(read_table(spark, data_dir, SHAPES), cell_size)


def current_region_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current geometry per region name and boundary file."""
    return current_features(read_table(spark, data_dir, SHAPES)).select(
        "collection", "name", "feature_pos", "geometry_type", "geometry"
    )


def _points(spark: SparkSession, data_dir: str, columns: list[str], dedupe: bool) -> DataFrame:
    rows = read_table(spark, data_dir, LISTINGS).select(*columns, "latitude", "longitude")
    rows = rows.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    return distinct_snapshots(rows) if dedupe else rows


def region_counts(points: DataFrame, geoms: RegionIndex) -> DataFrame:
    """``(region, n)`` for every region: points strictly inside, zeros included."""
    counts = points_in_regions(points, geoms).groupBy("region").agg(F.count(F.lit(1)).alias("n"))
    return (
        geoms.select("region")
        .join(counts, "region", "left")
        .select("region", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
    )


def region_counts_by_file(points: DataFrame, shapes: DataFrame) -> DataFrame:
    """``(collection, region, n)``: points strictly inside each region of each boundary file.

    Regions of one name in two files stay apart.
    """
    named = shapes.withColumn("name", F.struct("collection", "name"))
    return region_counts(points, region_geometries(named)).select(
        F.col("region.collection").alias("collection"), F.col("region.name").alias("region"), "n"
    )


def listings_per_region(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Listing rows strictly inside each region (repeats count each time), zeros included.

    The counts are written as one JSON object mapping region to count, and
    the stored object is returned as rows, so the join runs once.
    """
    counts = region_counts(_points(spark, data_dir, [], dedupe=False), regions(spark, data_dir))
    path = output or fresh_dir(spark, "listings_per_region")
    write_json_map(counts, "region", "n", path)
    return read_json_map(spark, path).select(F.col("key").alias("region"), F.col("value").alias("n"))


def region_listing_counts_by_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listings inside each region for every scrape run, zeros included.

    The region-by-run grid comes from exploding the list of runs (one entry
    per scrape run, a scalar subquery) for each region.
    """
    geoms = regions(spark, data_dir)
    listings = read_table(spark, data_dir, LISTINGS)
    runs = listings.agg(F.sort_array(F.collect_set("scrape_id")))
    inside = points_in_regions(_points(spark, data_dir, ["id", "scrape_id"], dedupe=False), geoms)
    counts = inside.groupBy("region", "scrape_id").agg(F.count_distinct("id").alias("n_listings"))
    grid = geoms.select("region", F.explode(runs.scalar()).alias("scrape_id"))
    return grid.join(counts, ["region", "scrape_id"], "left").select(
        "region", "scrape_id", F.coalesce("n_listings", F.lit(0)).alias("n_listings")
    )


def listings_with_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct listing row paired with each region that strictly contains it."""
    points = _points(spark, data_dir, ["id", "scrape_id"], dedupe=True)
    return points_in_regions(points, regions(spark, data_dir)).select("id", "scrape_id", "region")


def _containment_counts(spark: SparkSession, data_dir: str, geoms: RegionIndex | None = None) -> DataFrame:
    """Each distinct located listing row with the number of regions containing it."""
    points = _points(spark, data_dir, ["id", "scrape_id"], dedupe=True)
    return count_containing(points, geoms or regions(spark, data_dir), ["id", "scrape_id", "latitude", "longitude"])


def listings_outside_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows inside no region: on an edge, in a hole or gap, or off the map."""
    counted = _containment_counts(spark, data_dir)
    return counted.where(F.col("n_regions") == 0).select("id", "scrape_id", "latitude", "longitude")


def nearest_region_for_unplaced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest region, and its distance in degrees, of every listing row inside no region."""
    finite = [F.abs(c) < float("inf") for c in ("latitude", "longitude")]
    geoms = regions(spark, data_dir)
    outside = _containment_counts(spark, data_dir, geoms).where((F.col("n_regions") == 0) & finite[0] & finite[1])
    placed = nearest_region(outside, geoms, ["id", "scrape_id"])
    return placed.select("id", "scrape_id", "region", F.round("distance", 9).alias("distance"))


def listings_in_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows inside two or more overlapping regions.

    Counting by the same columns the de-duplication used lets both share one
    shuffle of the point rows.
    """
    counted = _containment_counts(spark, data_dir)
    return counted.where(F.col("n_regions") >= 2).select("id", "scrape_id", "n_regions")


def listing_density_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points strictly inside each region per square degree of its planar area."""
    geoms = regions(spark, data_dir)
    counts = region_counts(_points(spark, data_dir, [], dedupe=False), geoms)
    areas = geoms.select("region", polygon_area("polygons").alias("area"))
    return areas.join(counts, "region").select(
        "region", "area", "n", F.when(F.col("area") != 0, F.col("n") / F.col("area")).alias("density")
    )


def _priced_points(spark: SparkSession, data_dir: str) -> DataFrame:
    points = _points(spark, data_dir, ["id", "scrape_id", "price"], dedupe=True)
    return points_in_regions(points.withColumn("price", currency_to_int("price")), regions(spark, data_dir))


def avg_price_by_region_scrape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean nightly price of listings inside each region, per scrape run."""
    return _priced_points(spark, data_dir).groupBy("region", "scrape_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("price").alias("avg_price")
    )


def price_percentiles_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of price per region and run."""
    priced = _priced_points(spark, data_dir).where(F.col("price").isNotNull())
    return priced.groupBy("region", "scrape_id").agg(
        F.count(F.lit(1)).alias("n_priced"),
        nearest_rank("price", 0.5).cast("int").alias("p50"),
        nearest_rank("price", 0.9).cast("int").alias("p90"),
    )


def approx_price_quantiles_by_region(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of price per region and run.

    Uses a mergeable quantile sketch with rank error about ``1 / accuracy``,
    so memory per group is bounded however many rows it holds.
    """
    priced = _priced_points(spark, data_dir).where(F.col("price").isNotNull())
    grouped = priced.groupBy("region", "scrape_id").agg(
        F.count(F.lit(1)).alias("n_priced"),
        F.percentile_approx("price", [0.5, 0.9], accuracy).alias("q"),
    )
    return grouped.select(
        "region", "scrape_id", "n_priced", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def neighbourhood_region_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing rows whose coordinates lie in none of the regions their name maps to.

    A geocoding check: a distinct listing row with both coordinates is
    reported when the regions strictly containing its point and the regions
    whose ``listing`` crosswalk list names its ``neighbourhood_cleansed``
    share no region, and at least one side names some region.  Both region
    lists are reported sorted and ``;``-separated, as crosswalk lists are.  All grouping is keyed by listing row, so no
    region or neighbourhood becomes a hot key.
    """
    rows = _points(spark, data_dir, ["id", "scrape_id", "neighbourhood_cleansed"], dedupe=True)
    keys = ["id", "scrape_id", "neighbourhood_cleansed"]
    by_point = points_in_regions(rows, regions(spark, data_dir)).select(
        *keys, "region", F.lit(1).alias("_point"), F.lit(0).alias("_name")
    )
    by_name = crosswalk_join(rows, read_table(spark, data_dir, ALIASES), "neighbourhood_cleansed", "listing").select(
        *keys, F.col("region_name").alias("region"), F.lit(0).alias("_point"), F.lit(1).alias("_name")
    )
    per_region = by_point.unionByName(by_name).groupBy(*keys, "region").agg(
        F.max("_point").alias("_point"), F.max("_name").alias("_name")
    )
    per_row = per_region.groupBy(*keys).agg(
        F.max(F.col("_point") * F.col("_name")).alias("_agree"),
        F.concat_ws(";", F.sort_array(F.collect_list(F.when(F.col("_point") == 1, F.col("region"))))).alias(
            "point_regions"
        ),
        F.concat_ws(";", F.sort_array(F.collect_list(F.when(F.col("_name") == 1, F.col("region"))))).alias(
            "name_regions"
        ),
    )
    return per_row.where(F.col("_agree") == 0).select(*keys, "point_regions", "name_regions")


def region_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of current regions that share an area, where listings count twice."""
    return overlapping_regions(current_features(read_table(spark, data_dir, SHAPES)))
