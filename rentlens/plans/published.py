"""Jobs that go from raw files to published files, and the data of the listings map."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.listings import clean_listing_rows
from rentlens.operators.model import reviewed_rows
from rentlens.operators.spatial import current_features
from rentlens.operators.stats import count_while_writing
from rentlens.plans.boundaries import region_counts_by_file
from rentlens.plans.ingest import copy_survey_exports
from rentlens.plans.listings import check_stored
from rentlens.plans.ratings import SCRAPE_DATE, fit_importances
from rentlens.plans.rents import rent_by_region_rows, survey_rows, with_release_parts
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.files import (
    read_clean_listings_json,
    read_geojson_features,
    read_listing_export,
    read_multiline_csv,
    read_points,
    read_survey_exports,
    survey_cells,
    without_notes,
)
from rentlens.sources.sinks import (
    read_named_texts,
    write_csv,
    write_json_gzip,
    write_named_texts,
    write_table,
)
from rentlens.sources.storage import path_exists
from rentlens.sources.tables import ALIASES, LISTINGS, SHAPES
from rentlens.sources.versioned import next_path


def rent_from_survey_files(
    spark: SparkSession, exports: str, crosswalk: str, output: str | None = None, copies: str | None = None
) -> DataFrame:
    """Rent per map region and survey year from raw Latin-1 exports and a crosswalk CSV.

    ``crosswalk`` has the columns ``region_name`` and ``aliases``.  A UTF-8 copy
    of every export, without titles and notes, is written to ``copies``; the
    rents are read from those copies and written to ``output`` as one CSV file.
    Fails if either already exists.
    """
    output = output or fresh_dir(spark, "rent_csv")
    if path_exists(spark, output):
        raise FileExistsError(output)
    trimmed = without_notes(read_survey_exports(spark, exports, encoding="ISO-8859-1"))
    stored = copy_survey_exports(trimmed, copies or fresh_dir(spark, "survey_copies"))
    schema = spark.createDataFrame([], "region_name string, aliases string").schema
    names = read_multiline_csv(spark, crosswalk, schema).withColumn("source", F.lit("survey"))
    rents = rent_by_region_rows(with_release_parts(survey_cells(stored)), names)
    write_csv(rents, output, single_file=True)
    return read_multiline_csv(spark, output, rents.schema)


def _is_finite(c: str) -> Column:
    return F.abs(F.col(c)) < float("inf")


def region_counts_from_files(spark: SparkSession, points: str, boundaries: str, output: str | None = None) -> DataFrame:
    """Points inside each region of each GeoJSON file, zeros included.

    ``points`` is a CSV with latitude first and longitude second, whatever its
    header says; records without two finite numbers are skipped, as are
    features without a name.  One JSON object per boundary file, mapping region
    to count, is written below ``output`` and returned as rows.
    """
    located = read_points(spark, points).where(_is_finite("latitude") & _is_finite("longitude"))
    shapes = read_geojson_features(spark, boundaries).where(F.col("name").isNotNull())
    counts = region_counts_by_file(located, shapes)
    # A boundary file is read as one record, so its names fit one object.
    entries = F.map_from_entries(F.collect_list(F.struct("region", "n")))
    objects = counts.groupBy("collection").agg(F.to_json(entries).alias("counts"))
    output = output or fresh_dir(spark, "region_counts")
    write_named_texts(objects, "collection", "counts", output)
    stored = read_named_texts(spark, "collection", output)
    return stored.select("collection", F.explode(F.from_json("value", "map<string,bigint>")).alias("region", "n"))


def rating_drivers_from_exports(spark: SparkSession, exports: str, output: str | None = None) -> DataFrame:
    """Ranked rating drivers from raw listing export CSVs.

    The cleaned listings are stored as gzip JSON Lines under ``output/listings``
    and the model is fitted on what is read back.  The importances go to
    ``output/drivers`` as one CSV file.  Both are new versions that take the
    place of earlier ones (:func:`rentlens.sources.versioned.current_path`).
    """
    output = output or fresh_dir(spark, "drivers_from_exports")
    cleaned, written = count_while_writing(clean_listing_rows(read_listing_export(spark, exports)))
    listings = next_path(spark, f"{output}/listings")
    write_json_gzip(cleaned, listings)
    stored = read_clean_listings_json(spark, listings).drop("_corrupt_record")
    check_stored(written, len(cleaned.columns), stored)
    importances, n_rows = fit_importances(reviewed_rows(stored, SCRAPE_DATE))
    ranked = importances.withColumn("n_rows", F.lit(n_rows).cast("bigint"))
    drivers = next_path(spark, f"{output}/drivers")
    write_csv(ranked, drivers, single_file=True)
    return read_multiline_csv(spark, drivers, ranked.schema)


LAYER_VALUES = ("n", "survey_year", "average_rent", "median_rent")


def _feature_text() -> Column:
    """A GeoJSON feature with the layer values among its properties."""
    own = F.try_parse_json("properties").cast("map<string,variant>")
    kept = F.map_filter(F.coalesce(own, F.create_map().cast("map<string,variant>")), lambda k, _: ~k.isin(*LAYER_VALUES))
    added = F.create_map(*[part for c in LAYER_VALUES for part in (F.lit(c), F.col(c).cast("variant"))])
    properties = F.to_json(F.map_concat(kept, added))
    return F.concat(F.lit('{"type":"Feature","properties":'), properties, F.lit(',"geometry":'), "geometry", F.lit("}"))


def region_map_layers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Every current region with its listing count and latest long-term rent.

    Each boundary file is also written again as GeoJSON with these values among
    the properties, as a new version of ``output`` that takes the place of
    earlier ones.
    """
    shapes = read_table(spark, data_dir, SHAPES)
    points = read_table(spark, data_dir, LISTINGS).select("latitude", "longitude")
    counts = region_counts_by_file(points.where(_is_finite("latitude") & _is_finite("longitude")), shapes)
    rents = rent_by_region_rows(survey_rows(spark, data_dir), read_table(spark, data_dir, ALIASES))
    latest = rents.where(F.col("survey_year").isNotNull()).groupBy(F.col("region_name").alias("region")).agg(
        F.max_by(F.struct("survey_year", "average_rent", "median_rent"), "survey_year").alias("_rent")
    )
    features = current_features(shapes, keep=("properties",)).withColumnRenamed("name", "region")
    joined = features.join(counts, ["collection", "region"]).join(latest, "region", "left")
    layers = write_table(joined.select("*", "_rent.*").drop("_rent"), fresh_dir(spark, "map_layers"))
    ordered = F.sort_array(F.collect_list(F.struct("feature_pos", _feature_text().alias("text"))))
    features_text = F.array_join(F.transform(ordered, lambda f: f["text"]), ",")
    whole = F.concat(F.lit('{"type":"FeatureCollection","features":['), features_text, F.lit("]}"))
    files = layers.groupBy("collection").agg(whole.alias("text"))
    write_named_texts(files, "collection", "text", next_path(spark, output or fresh_dir(spark, "map_files")))
    return layers.select("collection", "region", *LAYER_VALUES)
