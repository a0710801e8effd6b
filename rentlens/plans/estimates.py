"""What a listing would charge per night, judged by comparable listings."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import currency_to_int
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.sinks import write_table
from rentlens.sources.storage import ensure_checkpoint_dir
from rentlens.sources.tables import LISTINGS

NUMBERS = ("accommodates", "bedrooms", "beds", "latitude", "longitude", "minimum_nights")
FEATURES = ("room", "bathrooms", *NUMBERS)
FOLDS = 2

# Shallow trees with well-filled leaves: most of what listings state says little about their price.
TREES = {"maxIter": 20, "maxDepth": 3, "minInstancesPerNode": 20}


def _offers(rows: DataFrame) -> DataFrame:
    """What each listing offers, with -1 for a missing number, and its price."""
    baths = F.regexp_extract("bathrooms_text", r"([0-9]+(\.[0-9]+)?)", 1).try_cast("double")
    numbers = {"bathrooms": baths} | {c: F.col(c).cast("double") for c in NUMBERS}
    return rows.select(
        "id",
        "current",
        F.coalesce("room_type", F.lit("")).alias("room_type"),
        *[F.coalesce(F.nanvl(value, F.lit(None)), F.lit(-1.0)).alias(c) for c, value in numbers.items()],
        currency_to_int("price").alias("price"),
        F.pmod(F.xxhash64("id"), F.lit(FOLDS)).alias("fold"),
    )


def nightly_price_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price, estimated price and their gap for every listing of the latest scrape run.

    Listings are split into folds by id.  Boosted trees learn the logarithm of
    the price from the listings of the other folds, each as last seen in any run,
    so no listing's own price reaches its estimate.  If the other folds hold no price to
    learn from, the typical price of all listings stands in; without any price at all
    the estimate is NULL.
    """
    listings = read_table(spark, data_dir, LISTINGS)
    latest = listings.agg(F.max("scrape_id")).scalar()
    last_row = F.max_by(F.struct("room_type", "bathrooms_text", "price", *NUMBERS), "scrape_id").alias("_row")
    known = listings.groupBy("id").agg(last_row, F.max("scrape_id").alias("_last_run"))
    known = known.select("id", "_row.*", (F.col("_last_run") == latest).alias("current"))
    rows = write_table(_offers(known), fresh_dir(spark, "listing_offers"))
    ensure_checkpoint_dir(spark)
    stages = [
        StringIndexer(inputCol="room_type", outputCol="room", stringOrderType="alphabetAsc", handleInvalid="keep"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        GBTRegressor(labelCol="log_price", predictionCol="log_estimate", checkpointInterval=5, seed=1, **TREES),
    ]
    priced = rows.where(F.col("price") > 0).withColumn("log_price", F.ln("price"))
    folds_priced = {r["fold"] for r in priced.select("fold").distinct().collect()}
    result = None
    for fold in range(FOLDS):
        own = rows.where(F.col("current") & (F.col("fold") == fold))
        if folds_priced - {fold}:
            own = Pipeline(stages=stages).fit(priced.where(F.col("fold") != fold)).transform(own)
        else:
            own = own.withColumn("log_estimate", priced.agg(F.avg("log_price")).scalar())
        part = own.select("id", "price", F.exp("log_estimate").alias("estimate"))
        result = part if result is None else result.unionByName(part)
    return result.withColumn("gap", F.col("price") / F.col("estimate") - 1)
