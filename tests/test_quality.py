"""Row validation splits the input into passing rows and quarantined failures."""

import pytest
from pyspark.sql import functions as F

from rentlens.plans.quality import REASONS, check_listing_rows


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_row_passes_or_is_quarantined(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet")
    aliases = spark.read.parquet(f"{data_dir}/region_aliases.parquet")
    passed, quarantined = check_listing_rows(raw, aliases)
    assert passed.columns == raw.columns
    assert set(r[0] for r in quarantined.select("reason").distinct().collect()) <= set(REASONS)
    failing_rows = quarantined.groupBy("id", "scrape_id", "last_scraped").agg(
        F.max(F.lit(1)).alias("_")
    )
    # Repeated input rows repeat in both outputs, so compare with row counts per key.
    raw_keys = raw.groupBy("id", "scrape_id", "last_scraped").count()
    failing_input = raw_keys.join(failing_rows, ["id", "scrape_id", "last_scraped"]).agg(F.sum("count")).first()[0] or 0
    assert passed.count() + failing_input == raw.count()
    # Passing rows come through unchanged.
    assert passed.exceptAll(raw).count() == 0
