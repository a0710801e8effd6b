"""The rating model: which listing features drive the overall review score.

Room type is numbered in descending alphabetical order, assembled with six
review scores and the price into an eight-number vector, and fitted with
gradient-boosted regression trees (Spark ML, distributed over the rows).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.sources.storage import ensure_checkpoint_dir

LABEL = "review_scores_rating"
ROOM_INDEX = "room_type_i"
FEATURES = (
    ROOM_INDEX,
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
    "price",
)
TRAIN_FRACTION = 0.75
SEED = 42

# Boosted-tree settings: 10 trees of depth 5, 32 bins, step 0.1, squared loss.
GBT_PARAMS = {"maxIter": 10, "maxDepth": 5, "maxBins": 32, "stepSize": 0.1, "lossType": "squared"}


#: Rows that one task takes through each pass of a fit.
ROWS_PER_TASK = 50_000


def reviewed_rows(clean: DataFrame, scraped_on: str | None = "2023-09-06", require_price: bool = True) -> DataFrame:
    """Clean listing rows with reviews (of one scrape date if given); -1 fills stay."""
    cond = F.col("number_of_reviews") > 0
    if scraped_on is not None:
        cond = cond & (F.col("last_scraped") == F.lit(scraped_on).cast("date"))
    if require_price:
        cond = cond & F.col("price").isNotNull()
    return clean.where(cond)


def split_column(seed: int = SEED, fraction: float = TRAIN_FRACTION) -> Column:
    """``train`` or ``validation`` as a fixed hash of ``(id, scrape_id)`` and the seed.

    Unlike a random split, the assignment does not depend on partitioning or
    row order, and copies of a row always land on the same side.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("id"), F.col("scrape_id")), F.lit(1_000_000))
    return F.when(bucket < int(fraction * 1_000_000), F.lit("train")).otherwise(F.lit("validation"))


def room_type_index(df: DataFrame, column: str = "room_type") -> DataFrame:
    """``(room_type, room_type_i)``: distinct values numbered from 0.0 in descending order.

    There is one row per distinct room type, so a global ordering is cheap.
    """
    distinct = df.select(column).where(F.col(column).isNotNull()).distinct()
    w = Window.orderBy(F.col(column).desc())
    return distinct.select(column, (F.row_number().over(w) - 1).cast("double").alias(ROOM_INDEX))


def _indexer() -> StringIndexer:
    return StringIndexer(inputCol="room_type", outputCol=ROOM_INDEX, stringOrderType="alphabetDesc", handleInvalid="keep")


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


#: What fitting, predicting and reporting read of a listing row.
MODEL_COLUMNS = ("id", "scrape_id", "room_type", *(c for c in FEATURES if c != ROOM_INDEX), LABEL)


def model_input(rows: DataFrame) -> DataFrame:
    """Rows with numeric features and label (price as double)."""
    return rows.withColumn("price", F.col("price").cast("double")).withColumn(LABEL, F.col(LABEL).cast("double"))


def assemble_features(rows: DataFrame) -> DataFrame:
    """The eight features and the label as scalar columns, one row per input row."""
    data = model_input(rows)
    indexed = _indexer().fit(data).transform(data)
    return indexed.select("id", "scrape_id", *FEATURES, F.col(LABEL).alias("label"))


@contextmanager
def held_for_fitting(rows: DataFrame) -> Iterator[tuple[DataFrame, int]]:
    """The rows, held in memory for as long as a model is fitted on them, and their number.

    A fit passes over its rows about a hundred times.  They are dealt over as many
    partitions as their number asks for, since a cached shuffle would otherwise
    keep all of ``spark.sql.shuffle.partitions``, mostly empty, in every pass.
    """
    read = rows.cache()
    try:
        n_rows = read.count()
        dealt = read.repartition(n_rows // ROWS_PER_TASK + 1).cache()
        try:
            yield dealt, n_rows
        finally:
            dealt.unpersist()
    finally:
        read.unpersist()


def fit_rating_model(rows: DataFrame, seed: int = SEED) -> PipelineModel:
    """Fit indexer, assembler and boosted trees on the given rows.

    The boosting loop checkpoints its running predictions to the
    shared checkpoint folder, so a lost executor late in a fit does not
    replay every earlier tree.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    gbt = GBTRegressor(featuresCol="features", labelCol=LABEL, seed=seed, checkpointInterval=5, **GBT_PARAMS)
    return Pipeline(stages=[_indexer(), _assembler(), gbt]).fit(model_input(rows))


def feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """``(feature, importance, position)``: importances ranked, ties by feature name."""
    values = model.stages[-1].featureImportances.toArray().tolist()
    ranked = sorted(zip(FEATURES, values), key=lambda fv: (-fv[1], fv[0]))
    schema = T.StructType(
        [
            T.StructField("feature", T.StringType(), False),
            T.StructField("importance", T.DoubleType(), False),
            T.StructField("position", T.IntegerType(), False),
        ]
    )
    return spark.createDataFrame([(f, float(v), i + 1) for i, (f, v) in enumerate(ranked)], schema)


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(model_input(rows))


def r_squared(predictions: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: ``r2 = 1 - SSE / SST`` about the rows' own mean label."""
    stats = predictions.select(
        ((F.col(label) - F.col(prediction)) ** 2).alias("se"), F.col(label).alias("y")
    ).agg(F.sum("se").alias("sse"), F.var_pop("y").alias("var"), F.count(F.lit(1)).alias("n"))
    return stats.select((F.lit(1.0) - F.col("sse") / (F.col("var") * F.col("n"))).alias("r2"))


__all__ = [
    "FEATURES",
    "assemble_features",
    "feature_importances",
    "fit_rating_model",
    "held_for_fitting",
    "predict",
    "r_squared",
    "reviewed_rows",
    "room_type_index",
    "split_column",
]
