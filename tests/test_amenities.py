"""Amenity counts of repeated, missing and unreadable lists, and what they shuffle."""

from rentlens.plans.listings import amenity_counts

# Made-up rows: run, listing and amenities as stored.
ROWS = [
    (1, 10, '["Wifi", "TV", "Wifi"]'),
    (1, 10, '["Wifi", "TV", "Wifi"]'),
    (1, 10, '["Wifi", "Pool", null]'),
    (1, 10, None),
    (1, 10, '["Wifi", "Sau'),
    (1, 11, '["wifi", " Wifi", "", "Caf\\u00e9"]'),
    (1, 12, "[]"),
    (1, 13, "none"),
    (1, 14, None),
    (1, 15, ""),
    (1, None, '["Wifi", "Gym"]'),
    (2, 10, '["Wifi"]'),
    (2, 11, '["Wifi"]'),
    (None, 10, '["TV"]'),
    (None, 11, '["TV"]'),
]


def _counts(spark, folder):
    rows = spark.createDataFrame(ROWS, "scrape_id long, id long, amenities string")
    rows.write.parquet(f"{folder}/listing_snapshots.parquet")
    return amenity_counts(spark, str(folder))


def test_amenity_counts_once_per_listing_and_run(spark, tmp_path):
    assert {(r[0], r[1]): r[2] for r in _counts(spark, tmp_path).collect()} == {
        (1, "Wifi"): 1,
        (1, "TV"): 1,
        (1, "Pool"): 1,
        (1, "wifi"): 1,
        (1, " Wifi"): 1,
        (1, ""): 1,
        (1, "Café"): 1,
        (1, "Gym"): 0,
        (2, "Wifi"): 2,
        (None, "TV"): 2,
    }


def test_lists_are_shuffled_before_they_are_taken_apart(spark, tmp_path):
    plan = _counts(spark, tmp_path)._jdf.queryExecution().executedPlan().toString()
    # The plan is printed from its result down to the scan.
    assert plan.index("Generate explode") < plan.rindex("Exchange hashpartitioning(scrape_id")
