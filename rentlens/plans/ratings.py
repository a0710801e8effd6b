"""What drives guest ratings: score correlations and the boosted-tree rating model.

Model rows are clean listing rows of the 2023-09-06 scrape with at least
one review and a price; the ``-1`` fills of missing scores stay as values.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.cleaning import union_all
from rentlens.operators.listings import clean_listing_rows
from rentlens.operators.model import (
    LABEL,
    MODEL_COLUMNS,
    SEED,
    assemble_features,
    feature_importances,
    fit_rating_model,
    held_for_fitting,
    predict,
    r_squared,
    reviewed_rows,
    room_type_index,
    split_column,
)
from rentlens.operators.stats import REVIEW_SCORES, correlation_matrix
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.sinks import write_table
from rentlens.sources.tables import LISTINGS
from rentlens.sources.versioned import group_paths, read_groups, replace_groups

SCRAPE_DATE = "2023-09-06"


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listing_rows(read_table(spark, data_dir, LISTINGS))


def model_rows(spark: SparkSession, data_dir: str, scraped_on: str = SCRAPE_DATE) -> DataFrame:
    """The rows the rating model learns from."""
    return reviewed_rows(_clean(spark, data_dir), scraped_on)


def review_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the seven review scores (49 rows)."""
    rows = reviewed_rows(_clean(spark, data_dir), SCRAPE_DATE, require_price=False)
    return correlation_matrix(rows, REVIEW_SCORES)


def correlation_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review-score correlation matrix computed separately for each room type."""
    rows = reviewed_rows(_clean(spark, data_dir), SCRAPE_DATE, require_price=False)
    return correlation_matrix(rows, REVIEW_SCORES, keys=("room_type",))


def index_room_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Room types numbered for modelling, 0.0 for the last in alphabetical order."""
    return room_type_index(read_table(spark, data_dir, LISTINGS))


def assemble_rating_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-number feature row and the label of every model row."""
    return assemble_features(model_rows(spark, data_dir))


def listing_train_validation_split(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Each model row assigned to ``train`` or ``validation``, about 75 to 25."""
    return model_rows(spark, data_dir).select("id", "scrape_id", split_column(seed).alias("split"))


def fit_importances(rows: DataFrame) -> tuple[DataFrame, int]:
    """The feature importances of the model fitted on ``rows``, and the number of rows."""
    with held_for_fitting(rows.select(*MODEL_COLUMNS)) as (held, n_rows):
        return feature_importances(rows.sparkSession, fit_rating_model(held)), n_rows


def rating_drivers(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Publish the importance of each of the eight features, fitted on all model rows."""
    importances, _ = fit_importances(model_rows(spark, data_dir))
    return write_table(importances, output or fresh_dir(spark, "rating_drivers"))


def _split_fit(spark: SparkSession, data_dir: str, seed: int):
    """The model rows with their split, and the model fitted on the train split."""
    rows = model_rows(spark, data_dir).select(*MODEL_COLUMNS).withColumn("split", split_column(seed))
    with held_for_fitting(rows.where(F.col("split") == "train")) as (train, _):
        return rows, fit_rating_model(train, seed)


def rating_predictions(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Predicted rating of every model row, from the model fitted on the train split."""
    rows, model = _split_fit(spark, data_dir, seed)
    return predict(model, rows).select(
        "id", "scrape_id", "split", F.col(LABEL).alias("label"), "prediction"
    )


def rating_model_r2(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """R-squared on the validation rows of the model fitted on the train rows."""
    rows, model = _split_fit(spark, data_dir, seed)
    scored = predict(model, rows.where(F.col("split") == "validation"))
    sizes = rows.agg(
        F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "validation").alias("n_validation"),
    )
    return r_squared(scored).select(
        "r2",
        sizes.select("n_train").scalar().alias("n_train"),
        sizes.select("n_validation").scalar().alias("n_validation"),
    )


def rating_drivers_per_scrape(spark: SparkSession, data_dir: str, max_parallel: int = 16) -> DataFrame:
    """Feature importances of the rating model fitted separately for each scrape run.

    Runs are few (one per quarter), and each fit is itself a distributed
    Spark job; several fits are submitted at once so the cluster stays busy.
    """
    rows = reviewed_rows(_clean(spark, data_dir), scraped_on=None).select(*MODEL_COLUMNS)
    # Stored by run, so that a fit reads its own run's files only.
    store = fresh_dir(spark, "rating_rows")
    replace_groups(rows.where(F.col("scrape_id").isNotNull()), store, "scrape_id")
    runs = map(int, group_paths(spark, store))

    def fit(run: int) -> DataFrame:
        model = fit_rating_model(read_groups(spark, store, [run]))
        return feature_importances(spark, model).select(F.lit(run).cast("bigint").alias("scrape_id"), "*")

    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        tables = list(pool.map(fit, sorted(runs)))
    schema = spark.createDataFrame([], "scrape_id bigint, feature string, importance double, position int").schema
    return union_all(spark, tables, schema)
