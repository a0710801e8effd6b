"""Jobs over the OCR'd monthly benchmark-price reports.

Each report file holds two tables of lines with eleven positional cells.
Only data lines have a last cell; the property type appears only on the
first line of its group, so it is carried down within each file in line
order.  The month comes from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import (
    currency_to_int,
    lenient_double,
    month_from_file_name,
    parent_folder,
    percent_to_ratio,
)
from rentlens.operators.cleaning import drop_incomplete_rows, empty_to_null, recode_values
from rentlens.operators.crosswalk import alias_bridge, crosswalk_join
from rentlens.operators.ordering import carry_down
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.schemas import REPORT_CELLS
from rentlens.sources.sinks import write_table
from rentlens.sources.tables import ALIASES, REPORTS

# Report labels renamed to the short property types used downstream.
PROPERTY_TYPE_NAMES = {"Residential / Composite": "Composite", "Single Family Detached": "House"}

# Spans of the seven reported changes, in cell order c4 to c10.
CHANGE_SPANS = ("1_month", "3_month", "6_month", "1_year", "3_year", "5_year", "10_year")

HISTORY_COLUMNS = (
    "property_type",
    "area",
    "benchmark_price",
    "price_index",
    *[f"{s}_change_percentage" for s in CHANGE_SPANS],
    "time",
)


def data_lines(lines: DataFrame) -> DataFrame:
    """The report lines that hold data, which are those with a last cell; empty cells are NULL."""
    return drop_incomplete_rows(lines.withColumns({c: empty_to_null(c) for c in REPORT_CELLS}), ["c10"])


def price_history_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed history rows from report lines ``(source_file, line_no, c0..c10)``.

    Lines without a last cell (blanks, titles, header fragments, damaged
    lines) are dropped before labels are carried down, so a title is never
    taken for a property type.  Labels are carried within a file only.
    """
    filled = carry_down(data_lines(lines), "c0", "source_file", "line_no")
    typed = recode_values(filled, "c0", PROPERTY_TYPE_NAMES)
    return typed.select(
        *keep,
        F.col("c0").alias("property_type"),
        F.col("c1").alias("area"),
        currency_to_int("c2").alias("benchmark_price"),
        lenient_double("c3").alias("price_index"),
        *[percent_to_ratio(f"c{i + 4}").alias(f"{s}_change_percentage") for i, s in enumerate(CHANGE_SPANS)],
        month_from_file_name("source_file").alias("time"),
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The price history rows, computed without publishing them."""
    return price_history_rows(read_table(spark, data_dir, REPORTS))


def price_index_history(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the monthly price history by property type and area; fails if it exists."""
    return write_table(price_history(spark, data_dir), output or fresh_dir(spark, "price_index_history"))


def benchmark_price_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean benchmark price and index per map region and property type."""
    history = price_history(spark, data_dir)
    matched = crosswalk_join(history, read_table(spark, data_dir, ALIASES), "area", "report")
    return matched.groupBy("region_name", "property_type", "time").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("benchmark_price").alias("benchmark_price"),
        F.avg("price_index").alias("price_index"),
    )


def report_change_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported one-year changes next to the change implied by prices a year apart."""
    history = price_history(spark, data_dir).select(
        "property_type", "area", "time", "benchmark_price", "1_year_change_percentage"
    )
    earlier = history.select(
        "property_type",
        "area",
        F.add_months("time", 12).alias("time"),
        F.col("benchmark_price").alias("_earlier_price"),
    )
    pairs = history.join(earlier, ["property_type", "area", "time"], "inner")
    implied = F.when(
        F.col("_earlier_price") != 0, F.col("benchmark_price") / F.col("_earlier_price") - 1
    )
    return pairs.select(
        "property_type",
        "area",
        "time",
        F.col("1_year_change_percentage").alias("reported"),
        implied.alias("implied"),
        (implied - F.col("1_year_change_percentage")).alias("gap"),
    )


def report_month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report folder: first and last month, months present and months missing."""
    files = read_table(spark, data_dir, REPORTS).select("source_file").distinct()
    months = files.select(
        parent_folder("source_file").alias("folder"), month_from_file_name("source_file").alias("month")
    ).where(F.col("month").isNotNull())
    per_folder = months.groupBy("folder").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("n_months"),
    )
    span = F.months_between("last_month", "first_month").cast("bigint") + 1
    return per_folder.withColumn("n_missing", span - F.col("n_months"))


def report_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the report crosswalk: per report folder and area, rows, months and matching regions.

    Uses the typed history rows.  ``n_regions`` counts the regions whose
    ``report`` list names the area exactly; 0 marks areas no region picks up
    (metro totals, renamed areas).
    """
    lines = read_table(spark, data_dir, REPORTS)
    typed = price_history_rows(lines, keep=("source_file",))
    per_area = typed.groupBy(parent_folder("source_file").alias("folder"), "area").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("time").alias("n_months")
    )
    bridge = alias_bridge(read_table(spark, data_dir, ALIASES), "report")
    regions = bridge.groupBy(F.col("alias").alias("area")).agg(F.count_distinct("region_name").alias("n_regions"))
    return per_area.join(regions, "area", "left").select(
        "folder", "area", "n_rows", "n_months", F.coalesce("n_regions", F.lit(0)).alias("n_regions")
    )
