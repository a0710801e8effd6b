"""The rating model: reproducible split, importances, held-out accuracy."""

import os

import pytest
from pyspark.sql import functions as F

from rentlens.operators import model
from rentlens.operators.model import FEATURES, feature_importances, fit_rating_model, split_column
from rentlens.plans import ratings


def test_split_is_fixed_by_key_and_seed(spark, sf01):
    rows = ratings.model_rows(spark, sf01)
    a = {(r[0], r[1]): r[2] for r in rows.select("id", "scrape_id", split_column(42)).collect()}
    b = {(r[0], r[1]): r[2] for r in rows.repartition(7).select("id", "scrape_id", split_column(42)).collect()}
    assert a == b
    n = len(a)
    share = sum(1 for v in a.values() if v == "validation") / n
    assert abs(share - 0.25) <= 4 * (0.1875 / n) ** 0.5
    other = {(r[0], r[1]): r[2] for r in rows.select("id", "scrape_id", split_column(7)).collect()}
    assert other != a


def test_planted_signal_ranks_first(spark):
    # Made-up listings whose rating is exactly their accuracy score.
    rows = [
        (i, 1, ["Entire home/apt", "Private room"][i % 2], (i % 50) / 10, 4.0 + (i % 3) / 10, 4.5, 4.6, 4.7, 4.8,
         100 + i % 17, (i % 50) / 10)
        for i in range(400)
    ]
    df = spark.createDataFrame(
        rows,
        "id bigint, scrape_id bigint, room_type string, review_scores_accuracy double, review_scores_cleanliness double, "
        "review_scores_checkin double, review_scores_communication double, review_scores_location double, "
        "review_scores_value double, price int, review_scores_rating double",
    )
    imp = feature_importances(spark, fit_rating_model(df)).collect()
    assert [r["feature"] for r in imp][0] == "review_scores_accuracy"
    assert sorted(r["feature"] for r in imp) == sorted(FEATURES)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert [r["position"] for r in imp] == list(range(1, 9))


def test_passes_of_a_fit_take_as_many_tasks_as_the_rows_need(spark, sf01, monkeypatch):
    seen = []

    def fit(rows, *_):
        seen.append((rows.count(), rows.rdd.getNumPartitions()))

    monkeypatch.setattr(ratings, "fit_rating_model", fit)
    monkeypatch.setattr(ratings, "feature_importances", lambda *_: None)
    rows = ratings.model_rows(spark, sf01)
    n = rows.count()
    assert ratings.fit_importances(rows) == (None, n)
    ratings._split_fit(spark, sf01, 42)
    monkeypatch.setattr(model, "ROWS_PER_TASK", n + 1, raising=False)
    ratings.fit_importances(rows.union(rows))
    assert [tasks for _, tasks in seen] == [1, 1, 2]
    assert seen[0][0] == n and 0 < seen[1][0] < n and seen[2][0] == 2 * n


@pytest.fixture(scope="module")
def sf1(spark):
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_rating_drivers_on_tables(spark, sf1):
    imp = ratings.rating_drivers(spark, sf1).orderBy("position").collect()
    assert len(imp) == 8 and all(r["importance"] >= 0 for r in imp)
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0, abs=1e-9)
    assert imp[0]["feature"] == "review_scores_accuracy"


def test_held_out_r2(spark, sf1):
    result = ratings.rating_model_r2(spark, sf1).collect()[0]
    eligible = ratings.model_rows(spark, sf1).count()
    assert result["n_train"] + result["n_validation"] == eligible
    assert result["r2"] >= 0.6


def test_predictions_cover_every_model_row(spark, sf01):
    preds = ratings.rating_predictions(spark, sf01)
    assert preds.count() == ratings.model_rows(spark, sf01).count()
    assert preds.where(F.col("prediction").isNull()).count() == 0


def test_rating_drivers_per_scrape(spark, sf1):
    from rentlens.operators.listings import clean_listing_rows
    from rentlens.operators.model import reviewed_rows

    result = ratings.rating_drivers_per_scrape(spark, sf1).collect()
    sizes = {
        r[0]: r[1]
        for r in reviewed_rows(clean_listing_rows(spark.read.parquet(f"{sf1}/listing_snapshots.parquet")), scraped_on=None)
        .groupBy("scrape_id")
        .count()
        .collect()
    }
    per_run = {}
    for r in result:
        per_run.setdefault(r["scrape_id"], []).append(r)
    assert per_run.keys() == sizes.keys()
    for run, rows in per_run.items():
        assert sorted(r["feature"] for r in rows) == sorted(FEATURES)
        assert sum(r["importance"] for r in rows) == pytest.approx(1.0, abs=1e-9)
        assert sorted(r["position"] for r in rows) == list(range(1, 9))
        if sizes[run] >= 500:
            assert min(rows, key=lambda r: r["position"])["feature"] == "review_scores_accuracy"
