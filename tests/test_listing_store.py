"""A listing store kept by scrape run: runs replace themselves, and only their files are read."""

import os

from pyspark.sql import functions as F

from rentlens.operators.listings import clean_listing_rows
from rentlens.plans.listings import read_listing_store, store_listings_by_run


def _files(store):
    return {os.path.join(folder, name) for folder, _, names in os.walk(store) for name in names if name.endswith(".parquet")}


def test_a_run_delivered_again_replaces_only_itself(spark, sf001, tmp_path):
    raw, store = spark.read.parquet(f"{sf001}/listing_snapshots.parquet"), str(tmp_path / "store")
    assert read_listing_store(spark, store) is None
    store_listings_by_run(raw, store)
    first = _files(store)
    last = raw.agg(F.max("scrape_id")).first()[0]
    again = raw.where((F.col("scrape_id") == last) & F.col("price").isNotNull()).distinct()
    for _ in range(2):
        store_listings_by_run(again, store)
        found = read_listing_store(spark, store)
        expected = clean_listing_rows(raw.where(F.col("scrape_id") != last).unionAll(again))
        assert found.columns == expected.columns and len(found.columns) == 61
        assert found.exceptAll(expected).count() == 0 and expected.exceptAll(found).count() == 0
    assert first <= _files(store)


def test_one_run_opens_its_own_files_only(spark, sf001, tmp_path):
    raw, store = spark.read.parquet(f"{sf001}/listing_snapshots.parquet"), str(tmp_path / "store")
    store_listings_by_run(raw, store)
    run = raw.agg(F.min("scrape_id")).first()[0]
    one = read_listing_store(spark, store, [run])
    assert all(f"part={run}/" in path for path in one.inputFiles())
    assert one.count() == raw.where(F.col("scrape_id") == run).count()
    assert read_listing_store(spark, store, [-5]) is None
