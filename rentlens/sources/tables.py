"""Access to the input tables, stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listing_snapshots"
SHAPES = "region_shapes"
ALIASES = "region_aliases"
SURVEYS = "rent_surveys"
SUMMARIES = "rent_summaries"
REPORTS = "price_reports"
DICTIONARY = "field_dictionary"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; column selection and filters reach the scan."""
    return spark.read.parquet(table_path(data_dir, name))
