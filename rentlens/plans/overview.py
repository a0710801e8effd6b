"""A yearly overview per map region joining the three markets.

Long-term rent comes from the surveys, short-term activity from the listing
scrapes and home prices from the monthly reports; each is matched to map
regions through its own crosswalk list and aggregated to (region, year)
before the three are joined, so the joins only see one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import currency_to_int, file_folder
from rentlens.operators.crosswalk import crosswalk_join
from rentlens.operators.listings import ENTIRE_HOME, distinct_snapshots
from rentlens.operators.spatial import points_in_regions, region_geometries
from rentlens.plans.reports import price_history
from rentlens.plans.rents import rent_by_region_rows, rent_summary_numeric, survey_rows
from rentlens.sources import read_table
from rentlens.sources.tables import ALIASES, LISTINGS, SHAPES

KEYS = ["region_name", "year"]


def region_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent, listings, nightly price and composite home price per region and year."""
    aliases = read_table(spark, data_dir, ALIASES)
    rent = rent_by_region_rows(survey_rows(spark, data_dir), aliases).withColumnRenamed("survey_year", "year")

    rows = distinct_snapshots(
        read_table(spark, data_dir, LISTINGS).select("id", "scrape_id", "last_scraped", "neighbourhood_cleansed", "price")
    )
    listed = crosswalk_join(rows, aliases, "neighbourhood_cleansed", "listing")
    stays = listed.groupBy("region_name", F.year("last_scraped").alias("year")).agg(
        F.count_distinct("id").alias("n_listings"), F.avg(currency_to_int("price")).alias("avg_nightly_price")
    )

    composite = price_history(spark, data_dir).where((F.col("property_type") == "Composite") & F.col("time").isNotNull())
    homes = (
        crosswalk_join(composite, aliases, "area", "report")
        .groupBy("region_name", F.year("time").alias("year"))
        .agg(F.avg("benchmark_price").alias("composite_price"))
    )

    joined = rent.join(stays, KEYS, "full_outer").join(homes, KEYS, "full_outer")
    return joined.select(
        "region_name",
        "year",
        "average_rent",
        "median_rent",
        "n_listings",
        "avg_nightly_price",
        "composite_price",
    )


# Nights in the month used to compare nightly prices with monthly rents.
NIGHTS_PER_MONTH = 30


def short_term_vs_long_term_rent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether short-term renting out-earns long-term letting, per region and year.

    ``monthly_short_term`` is thirty nights at the region's mean nightly
    price; ``ratio`` divides it by the mean long-term average rent.  Only
    regions and years with both figures appear.
    """
    overview = region_market_overview(spark, data_dir)
    both = overview.where(F.col("avg_nightly_price").isNotNull() & F.col("average_rent").isNotNull())
    monthly = F.col("avg_nightly_price") * NIGHTS_PER_MONTH
    return both.select(
        "region_name",
        "year",
        "average_rent",
        monthly.alias("monthly_short_term"),
        F.when(F.col("average_rent") != 0, monthly / F.col("average_rent")).alias("ratio"),
    )


def _with_latest_run(surveys: DataFrame, listings: DataFrame) -> DataFrame:
    """Surveys with the ``scrape_id`` of the latest scrape run begun by 31 October of their year.

    Runs are few, whatever the number of listings, so they fit one list.
    """
    begun = listings.groupBy("scrape_id").agg(F.min("last_scraped").alias("begun")).where("scrape_id IS NOT NULL")
    runs = begun.select(F.collect_list(F.struct("begun", "scrape_id"))).scalar()
    by_then = F.filter("runs", lambda run: run["begun"] <= F.make_date("survey_year", F.lit(10), F.lit(31)))
    return surveys.withColumn("runs", runs).withColumn("scrape_id", F.array_max(by_then)["scrape_id"]).drop("runs")


def entire_homes_vs_vacant_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entire homes let short-term in each metro against its vacant long-term rental units, per survey year.

    Vacant units come from the metro total that ends each rent summary.  Homes are
    the distinct listings inside a region of the metro's own boundary file, in the
    last scrape run before the survey's end of October.
    """
    listings = read_table(spark, data_dir, LISTINGS)
    summaries = rent_summary_numeric(spark, data_dir).withColumn("folder", file_folder("release")).where("survey_year IS NOT NULL")
    total = F.max_by(F.struct("units", "vacancy_rate"), F.struct("line_no", "release"))
    totals = summaries.groupBy("folder", "survey_year").agg(total.alias("total")).select("folder", "survey_year", "total.*")
    totals = totals.withColumn("vacant_units", F.col("units") * F.col("vacancy_rate") / 100)
    totals = _with_latest_run(totals, listings)

    # A region is known by its folder too, so each metro counts its own boundaries only.
    folder = file_folder("collection")
    named = read_table(spark, data_dir, SHAPES).withColumn("name", F.concat_ws("\n", folder, "name"))
    homes = listings.where((F.col("room_type") == ENTIRE_HOME) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    homes = homes.select("id", "scrape_id", "latitude", "longitude").distinct()
    placed = points_in_regions(homes, region_geometries(named)).withColumn("folder", F.split("region", "\n")[0])
    counts = placed.groupBy("folder", "scrape_id").agg(F.count_distinct("id").alias("found"))
    entire = F.when(F.col("scrape_id").isNotNull(), F.coalesce("found", F.lit(0)))
    return totals.join(counts, ["folder", "scrape_id"], "left").withColumn("entire_homes", entire).select(
        "folder", "survey_year", "units", "vacancy_rate", "vacant_units", "scrape_id", "entire_homes",
        F.try_divide("entire_homes", "vacant_units").alias("homes_per_vacant_unit"),
    )
