"""Home prices before the first and after the last report.

Both jobs read the typed price history: rows with a property type, an area, a
month and a price above 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.plans.reports import CHANGE_SPANS, price_history
from rentlens.sources import fresh_dir
from rentlens.sources.sinks import write_table

#: Months that each reported change looks back, in the order of the report's cells.
SPAN_MONTHS = dict(zip(CHANGE_SPANS, (1, 3, 6, 12, 36, 60, 120)))
SERIES = ("property_type", "area")
HORIZON = 6
LEARN_MONTHS = 12


def _priced(history: DataFrame) -> DataFrame:
    return history.where("property_type IS NOT NULL AND area IS NOT NULL AND time IS NOT NULL AND benchmark_price > 0")


def backcast_prices(history: DataFrame) -> DataFrame:
    """Reported prices, and those that later reports imply for earlier months.

    A report that states a price and its change over some months implies the price
    of that many months ago.  Medians over all reports keep damaged cells from
    moving a month's price; a price that was reported itself goes first.
    """
    spans = [F.struct(F.lit(months).alias("months"), F.col(f"{span}_change_percentage").alias("change")) for span, months in SPAN_MONTHS.items()]
    own = F.struct(F.lit(0).alias("months"), F.lit(0.0).alias("change"))
    stated = _priced(history).select(*SERIES, "time", "benchmark_price", F.explode(F.array(own, *spans)).alias("span")).where("span.change > -1")
    prices = stated.select(
        *SERIES,
        F.add_months("time", -F.col("span.months")).alias("time"),
        (F.col("span.months") == 0).alias("reported"),
        (F.col("benchmark_price") / (1 + F.col("span.change"))).alias("price"),
    )
    by_kind = {"reported": F.col("reported"), "implied": ~F.col("reported")}
    grouped = prices.groupBy(*SERIES, "time").agg(
        *[F.count_if(kind).alias(f"n_{name}") for name, kind in by_kind.items()],
        *[F.median(F.when(kind, F.col("price"))).alias(f"{name}_price") for name, kind in by_kind.items()],
    )
    return grouped.withColumn("price", F.coalesce("reported_price", "implied_price"))


def home_price_backcast(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish home prices from ten years before the first report on; fails if the output exists."""
    return write_table(backcast_prices(price_history(spark, data_dir)), output or fresh_dir(spark, "price_backcast"))


def forecast_prices(history: DataFrame) -> DataFrame:
    """Forecasts for the six months after each series' end, and tests on its last six.

    A forecast continues the trend line through the logarithms of the prices of the
    last twelve reported months, starting from the median of their latest three, each moved
    along the trend.  For the tests the series ends six months earlier, so no
    tested price is known to its forecast.
    """
    monthly = _priced(history).groupBy(*SERIES, "time").agg(F.median("benchmark_price").alias("price"))
    month = F.year("time") * 12 + F.month("time")
    whole = Window.partitionBy(*SERIES)
    placed = monthly.select(*SERIES, "price", month.alias("month"), F.max(month).over(whole).alias("last"))
    known = placed.withColumn("end", F.explode(F.array("last", F.col("last") - HORIZON))).where("month <= end")
    newest_first = Window.partitionBy(*SERIES, "end").orderBy(F.desc("month"))
    known = known.withColumn("age", F.row_number().over(newest_first)).where(F.col("age") <= LEARN_MONTHS)
    trends = known.groupBy(*SERIES, "last", "end").agg(
        F.coalesce(F.regr_slope(F.ln("price"), F.col("month")), F.lit(0.0)).alias("slope"),
        F.slice(F.sort_array(F.collect_list(F.struct("month", "price")), False), 1, 3).alias("latest"),
    )
    moved = F.transform("latest", lambda p: F.ln(p["price"]) + F.col("slope") * (F.col("end") - p["month"]))
    level = F.array_sort(moved)[F.floor(F.size("latest") / 2).cast("int")]
    ahead = trends.select(*SERIES, "last", "end", "slope", level.alias("level"), F.explode(F.sequence(F.lit(1), F.lit(HORIZON))).alias("ahead"))
    forecasts = ahead.select(
        *SERIES, "last", (F.col("end") + F.col("ahead")).alias("month"), F.exp(F.col("level") + F.col("slope") * F.col("ahead")).alias("forecast")
    )
    actual = placed.select(*SERIES, "month", F.col("price").alias("actual"))
    joined = forecasts.join(actual, [*SERIES, "month"], "left").where("actual IS NOT NULL OR month > last")
    time = F.make_date(F.floor((F.col("month") - 1) / 12).cast("int"), ((F.col("month") - 1) % 12 + 1).cast("int"), F.lit(1))
    return joined.select(*SERIES, time.alias("time"), "forecast", "actual")


def home_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark home prices six months ahead per property type and area, with a test on the last six."""
    return forecast_prices(price_history(spark, data_dir))
