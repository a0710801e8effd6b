"""Jobs that publish tables store every column and respect existing output."""

import tempfile

import pytest

from rentlens.plans import listings, reports, rents
from rentlens.sources.versioned import read_current


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="publish-") + "/out"


def test_full_tables_are_stored(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/listing_snapshots.parquet")
    out = _fresh()
    listings.dedupe_listing_snapshots(spark, sf001, out)
    assert spark.read.parquet(out).columns == raw.columns
    out = _fresh()
    listings.type_listings_by_dictionary(spark, sf001, out)
    assert spark.read.parquet(out).columns == raw.columns


def test_clean_listings_replaces_by_new_version(spark, sf001):
    out = _fresh()
    listings.clean_listings(spark, sf001, out)
    listings.clean_listings(spark, sf001, out)
    stored = read_current(spark, out)
    assert len(stored.columns) == 61
    assert stored.count() == spark.read.parquet(f"{sf001}/listing_snapshots.parquet").count()


@pytest.mark.parametrize("job", [rents.rent_by_region, rents.clean_rent_table, reports.price_index_history])
def test_publish_once_jobs_refuse_existing_output(spark, sf001, job):
    out = _fresh()
    job(spark, sf001, out)
    with pytest.raises(Exception):
        job(spark, sf001, out)


def test_clean_listings_logs_both_sides_counts(spark, sf001, tmp_path, caplog):
    with caplog.at_level("INFO", logger="rentlens.plans.listings"):
        listings.clean_listings(spark, sf001, str(tmp_path / "clean"))
    counts = [r.getMessage().split(": ")[1] for r in caplog.records if "clean listings" in r.getMessage()]
    assert len(counts) == 2 and counts[0] == counts[1] and "61 columns" in counts[0]
