"""Jobs over the long-term rent surveys and rent summaries.

Survey exports keep every cell as text: measures such as ``1,234`` or the
suppression marker ``**``, each followed by a reliability letter.  Releases
are named ``<folder>/<statistic>_rent_oct-<year>.csv``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import base_name, file_folder, grouped_number_to_double, survey_year
from rentlens.operators.cleaning import drop_flag_columns, drop_trailing_null_column, marker_to_value
from rentlens.operators.crosswalk import alias_bridge, crosswalk_join, join_measures
from rentlens.operators.stats import grouped_means
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.schemas import SURVEY_MEASURES
from rentlens.sources.sinks import write_table
from rentlens.sources.tables import ALIASES, SUMMARIES, SURVEYS

SUPPRESSED = "**"
NOT_COMPARABLE = "++"
SUMMARY_TEXT_COLUMNS = ("vacancy_rate", "average_rent", "median_rent", "pct_change", "units")
SUMMARY_MEASURES = ("vacancy_rate", "availability_rate", "average_rent", "median_rent", "pct_change", "units")


def statistic(release: Column | str) -> Column:
    """``average`` or ``median`` for a rent release name, else NULL."""
    kind = F.regexp_extract(base_name(release), r"^(average|median)_rent_oct-[0-9]{4}\.csv$", 1)
    return F.when(kind != "", kind)


def measure_value(c: Column | str) -> Column:
    """A survey measure as a number: ``**`` is NULL, commas are dropped."""
    cell = F.col(c) if isinstance(c, str) else c
    return F.when(cell != SUPPRESSED, grouped_number_to_double(cell))


def surveys(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SURVEYS)


def with_release_parts(survey: DataFrame) -> DataFrame:
    """Survey rows with ``folder``, ``survey_year`` and ``statistic`` of their release."""
    return survey.withColumns(
        {"folder": file_folder("release"), "survey_year": survey_year("release"), "statistic": statistic("release")}
    )


def survey_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survey table with the parts of its release names."""
    return with_release_parts(surveys(spark, data_dir))


def clean_rent_table(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish survey rows for reading: measures as text, suppressed cells as ``-1``.

    Reliability letters go; the trailing empty column goes when no row holds
    a value in it.  Fails if the output already exists.
    """
    rows = drop_flag_columns(surveys(spark, data_dir)).select("release", "line_no", "area", *SURVEY_MEASURES, "blank")
    rows = drop_trailing_null_column(rows).withColumns(marker_to_value(SURVEY_MEASURES, SUPPRESSED, "-1"))
    return write_table(rows, output or fresh_dir(spark, "clean_rent_table"))


def clean_rent_summary(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish rent summaries by zone: availability and letters dropped, ``**`` as ``-1``."""
    rows = read_table(spark, data_dir, SUMMARIES).select("release", "line_no", "zone", *SUMMARY_TEXT_COLUMNS)
    rows = rows.withColumns(marker_to_value(SUMMARY_TEXT_COLUMNS, SUPPRESSED, "-1"))
    return write_table(rows, output or fresh_dir(spark, "clean_rent_summary"))


def rent_by_region_rows(survey: DataFrame, aliases: DataFrame) -> DataFrame:
    """Mean of the average and median total rent per region and survey year.

    Average and median files of one folder and year are paired on identical
    area text; each pair counts once for every region whose survey list
    names the area.  ``median_rent`` is therefore a mean of medians.
    """
    keys = ["folder", "survey_year", "area"]
    avg = survey.where(F.col("statistic") == "average").select(*keys, measure_value("total").alias("average_total"))
    med = survey.where(F.col("statistic") == "median").select(*keys, measure_value("total").alias("median_total"))
    pairs = join_measures(avg, med, keys)
    matched = crosswalk_join(pairs, aliases, "area", "survey")
    return grouped_means(
        matched, ["region_name", "survey_year"], {"median_rent": "median_total", "average_rent": "average_total"}
    )


def rent_by_region(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish long-term rent per map region and survey year; fails if the output exists."""
    result = rent_by_region_rows(survey_rows(spark, data_dir), read_table(spark, data_dir, ALIASES))
    return write_table(result, output or fresh_dir(spark, "rent_by_region"))


def bedroom_rent_by_region(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish mean average rent by bedroom count per region and survey year."""
    rows = survey_rows(spark, data_dir).where(F.col("statistic") == "average")
    matched = crosswalk_join(rows, read_table(spark, data_dir, ALIASES), "area", "survey")
    result = grouped_means(matched, ["region_name", "survey_year"], {m: measure_value(m) for m in SURVEY_MEASURES})
    return write_table(result, output or fresh_dir(spark, "bedroom_rent_by_region"))


def region_alias_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crosswalk as one row per region, source and alias name."""
    return alias_bridge(read_table(spark, data_dir, ALIASES))


def regions_without_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey year, the regions whose survey names match no surveyed area.

    ``no_list`` marks regions without a survey list, ``no_match`` those whose
    names all miss.  The grid of regions by years comes from exploding the
    list of survey years, a scalar subquery with one entry per year.
    """
    aliases = read_table(spark, data_dir, ALIASES)
    rows = survey_rows(spark, data_dir).select("survey_year", "area").where(F.col("survey_year").isNotNull())
    years = rows.agg(F.sort_array(F.collect_set("survey_year")).alias("_years"))
    survey_lists = aliases.where(F.col("source") == "survey").groupBy("region_name").agg(
        F.max(F.coalesce(F.length("aliases"), F.lit(0))).alias("_list_len")
    )
    regions = aliases.select("region_name").distinct().join(survey_lists, "region_name", "left")
    grid = regions.select("region_name", "_list_len", F.explode(years.scalar()).alias("survey_year"))
    matched = (
        crosswalk_join(rows.distinct(), aliases, "area", "survey").select("region_name", "survey_year").distinct()
    )
    missing = grid.join(matched, ["region_name", "survey_year"], "left_anti")
    reason = F.when(F.coalesce(F.col("_list_len"), F.lit(0)) == 0, "no_list").otherwise("no_match")
    return missing.select("region_name", "survey_year", reason.alias("reason"))


def metro_rent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metro-wide average and median total rent per folder and year, from each file's last row."""
    rows = survey_rows(spark, data_dir).where(F.col("statistic").isNotNull())
    last = rows.groupBy("release", "folder", "survey_year", "statistic").agg(
        F.max_by(F.struct("area", "total"), F.col("line_no")).alias("t")
    )
    avg = last.where(F.col("statistic") == "average").select(
        "folder", "survey_year", F.col("t.area").alias("_a_area"), measure_value("t.total").alias("average_total")
    )
    med = last.where(F.col("statistic") == "median").select(
        "folder", "survey_year", F.col("t.area").alias("_m_area"), measure_value("t.total").alias("median_total")
    )
    both = avg.join(med, ["folder", "survey_year"], "full_outer")
    return both.select(
        "folder",
        "survey_year",
        F.coalesce("_a_area", "_m_area").alias("metro_area"),
        "average_total",
        "median_total",
    )


def survey_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per survey area name: rows, releases and the number of regions it matches."""
    per_area = surveys(spark, data_dir).groupBy("area").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("release").alias("n_releases")
    )
    bridge = alias_bridge(read_table(spark, data_dir, ALIASES), "survey")
    regions = bridge.groupBy(F.col("alias").alias("area")).agg(F.count_distinct("region_name").alias("n_regions"))
    return per_area.join(regions, "area", "left").select(
        "area", "n_rows", "n_releases", F.coalesce("n_regions", F.lit(0)).alias("n_regions")
    )


def _summary_number(c: str, cast: str = "double") -> Column:
    cell = F.col(c)
    return F.when(~cell.isin(SUPPRESSED, NOT_COMPARABLE), F.regexp_replace(cell, ",", "").try_cast(cast))


def rent_summary_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent summaries as numbers per zone and year; rates and change stay in percent."""
    rows = read_table(spark, data_dir, SUMMARIES)
    return rows.select(
        "release",
        "line_no",
        "zone",
        survey_year("release").alias("survey_year"),
        *[_summary_number(c).alias(c) for c in SUMMARY_MEASURES[:-1]],
        _summary_number("units", "bigint").alias("units"),
    )


def _year_over_year(current: DataFrame, keys: list[str], value: str, prev: str) -> DataFrame:
    """Attach the previous calendar year's value of the same keys."""
    earlier = current.select(*keys, (F.col("survey_year") + 1).alias("survey_year"), F.col(value).alias(prev))
    return current.join(earlier, [*keys, "survey_year"], "left")


def vacancy_trend_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year change in vacancy rate (percentage points) for every zone."""
    rows = read_table(spark, data_dir, SUMMARIES).select(
        file_folder("release").alias("folder"),
        "zone",
        survey_year("release").alias("survey_year"),
        F.when(F.col("vacancy_rate") != SUPPRESSED, F.col("vacancy_rate").try_cast("double")).alias("v"),
    )
    yearly = rows.groupBy("folder", "zone", "survey_year").agg(F.avg("v").alias("vacancy_rate"))
    joined = _year_over_year(yearly, ["folder", "zone"], "vacancy_rate", "prev_vacancy_rate")
    return joined.select(
        "folder",
        "zone",
        "survey_year",
        "vacancy_rate",
        "prev_vacancy_rate",
        (F.col("vacancy_rate") - F.col("prev_vacancy_rate")).alias("change_points"),
    )


def rent_growth_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-over-year growth of the average total rent for every survey area."""
    rows = survey_rows(spark, data_dir).where(F.col("statistic") == "average")
    yearly = rows.groupBy("folder", "area", "survey_year").agg(F.avg(measure_value("total")).alias("average_total"))
    joined = _year_over_year(yearly, ["folder", "area"], "average_total", "prev_average_total")
    growth = F.when(F.col("prev_average_total") != 0, F.col("average_total") / F.col("prev_average_total") - 1)
    return joined.select(
        "folder", "area", "survey_year", "average_total", "prev_average_total", growth.alias("growth")
    )


def survey_reliability_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells per release, measure and reliability grade (``**`` for suppressed)."""
    rows = surveys(spark, data_dir)
    cells = F.array(
        *[
            F.struct(F.lit(m).alias("measure"), F.col(m).alias("cell"), F.col(f"{m}_rel").alias("rel"))
            for m in SURVEY_MEASURES
        ]
    )
    long = rows.select("release", F.inline(cells))
    rel = F.trim(F.col("rel"), F.lit(" \t\r\n"))
    grade = F.when(F.col("cell") == SUPPRESSED, F.lit(SUPPRESSED)).when(
        rel.isNull() | (rel == ""), F.lit("none")
    ).otherwise(rel)
    return long.groupBy("release", "measure", grade.alias("grade")).agg(F.count(F.lit(1)).alias("n"))
