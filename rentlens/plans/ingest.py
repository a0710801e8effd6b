"""Jobs that read the raw input files into the tables the other jobs use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import grouped_number_to_double
from rentlens.operators.listings import CLEAN_SUMMARY_COLUMNS
from rentlens.operators.spatial import current_features
from rentlens.sources import fresh_dir
from rentlens.sources.files import (
    csv_records,
    read_clean_listings_json,
    read_geojson_features,
    read_listing_export,
    read_positional_csv,
    named_cells,
    read_survey_exports,
    survey_cells,
    without_notes,
)
from rentlens.sources.sinks import read_named_texts, write_named_texts, write_table

LISTING_EXPORT_COLUMNS = (
    "id",
    "scrape_id",
    "last_scraped",
    "name",
    "description",
    "amenities",
    "price",
    "latitude",
    "accommodates",
    "review_scores_rating",
    "first_review",
)


def ingest_report_csv(spark: SparkSession, root: str) -> DataFrame:
    """Report lines of every CSV below ``root``, with file and line position."""
    return read_positional_csv(spark, root)


def ingest_boundary_files(spark: SparkSession, root: str) -> DataFrame:
    """One current geometry per region name of every GeoJSON file below ``root``."""
    return current_features(read_geojson_features(spark, root)).select(
        "collection", "name", "feature_pos", "geometry_type", "geometry"
    )


def ingest_clean_listings_json(spark: SparkSession, path: str) -> DataFrame:
    """Clean listings from gzip JSON Lines, broken lines kept in ``_corrupt_record``."""
    return read_clean_listings_json(spark, path).select(*CLEAN_SUMMARY_COLUMNS, "_corrupt_record")


def ingest_listing_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish the typed 75-column listing table read from raw export CSVs."""
    stored = write_table(read_listing_export(spark, root), output or fresh_dir(spark, "listing_export"))
    return stored.select(*LISTING_EXPORT_COLUMNS)


def trim_survey_exports(spark: SparkSession, root: str) -> DataFrame:
    """The data records of raw Latin-1 survey exports, titles and notes dropped."""
    return survey_cells(without_notes(read_survey_exports(spark, root, encoding="ISO-8859-1")))


def copy_survey_exports(exports: DataFrame, target: str) -> DataFrame:
    """Write each export as a UTF-8 file of its own and return the exports read back."""
    spark = exports.sparkSession
    write_named_texts(exports.select("release", F.array_join("records", "\n").alias("text")), "release", "text", target)
    copies = read_named_texts(spark, "release", target)
    return copies.select("release", csv_records(F.col("value")).alias("records"))


def transcode_survey_exports(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Write a UTF-8 copy of every Latin-1 survey export and return the copies' records."""
    exports = read_survey_exports(spark, source, encoding="ISO-8859-1")
    copies = copy_survey_exports(exports, target or fresh_dir(spark, "survey_utf8"))
    return survey_cells(copies, empty_text_is_null=False)


def survey_archive_from_files(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Publish an archive of survey files as one row per record and measure; fails if the output exists.

    Layouts may differ from file to file: each is read by its own header.  Cells
    that hold no number, such as ``**``, are NULL; reliability letters are kept.
    """
    cells = named_cells(read_survey_exports(spark, root))
    letter = F.regexp_replace("flag", r"(?U)^\s+|\s+$", "")
    rows = cells.select(
        "release", "line_no", "area", "measure", grouped_number_to_double("cell").alias("value"), F.nullif(letter, F.lit("")).alias("reliability")
    )
    return write_table(rows, output or fresh_dir(spark, "survey_archive"))
