"""Writers round-trip and refuse to replace published output."""

import tempfile

import pytest

from rentlens.sources.sinks import read_json_map, write_json_map, write_table


def test_json_map_round_trip(spark):
    df = spark.createDataFrame([("A", 3), ("B", 0), ("C é", 12)], "region string, n bigint")
    path = tempfile.mkdtemp(prefix="map-") + "/out"
    write_json_map(df, "region", "n", path)
    text = spark.read.text(path).collect()
    assert len(text) == 1 and text[0][0].startswith("{")
    assert sorted(tuple(r) for r in read_json_map(spark, path).collect()) == [("A", 3), ("B", 0), ("C é", 12)]


def test_write_table_fails_if_output_exists(spark):
    df = spark.createDataFrame([(1,)], "a int")
    path = tempfile.mkdtemp(prefix="table-") + "/t"
    assert write_table(df, path).collect() == [(1,)]
    with pytest.raises(Exception):
        write_table(df, path)
    assert write_table(df, path, mode="overwrite").count() == 1


def test_versions_never_delete_and_skip_half_written(spark):
    import datetime
    import os

    from rentlens.sources.versioned import publish_version, read_current, upsert_latest

    target = tempfile.mkdtemp(prefix="versions-") + "/t"
    d = datetime.date
    rows = spark.createDataFrame(
        [(1, 10, d(2023, 3, 1), "a"), (1, 20, d(2023, 6, 1), "b"), (2, 10, d(2023, 3, 1), "c")],
        "id bigint, scrape_id bigint, last_scraped date, name string",
    )
    first = sorted(tuple(r) for r in upsert_latest(rows, target).collect())
    assert first == [(1, 20, d(2023, 6, 1), "b"), (2, 10, d(2023, 3, 1), "c")]
    # Re-applying the same rows changes nothing.
    assert sorted(tuple(r) for r in upsert_latest(rows, target).collect()) == first
    # Changes left half-written by a crash are skipped, kept, and passed over.
    os.makedirs(f"{target}/changes-00000003")
    assert sorted(tuple(r) for r in read_current(spark, target).collect()) == first
    older = spark.createDataFrame([(1, 5, d(2022, 1, 1), "old")], rows.schema)
    assert sorted(tuple(r) for r in upsert_latest(older, target).collect()) == first
    assert sorted(os.listdir(target)) == ["changes-00000002", "changes-00000003", "changes-00000004", "version-00000001"]
    replaced = publish_version(rows.limit(1), target)
    assert replaced.count() == 1 and read_current(spark, target).count() == 1


def test_an_upsert_writes_its_own_rows_only(spark):
    import datetime
    import os

    from rentlens.sources.versioned import MAX_CHANGES, read_current, upsert_latest

    target = tempfile.mkdtemp(prefix="upserts-") + "/t"
    schema = "id bigint, scrape_id bigint, last_scraped date, name string"
    day = datetime.date(2023, 1, 1)
    upsert_latest(spark.range(5000).selectExpr("id", "0L AS scrape_id", "DATE '2023-01-01' AS last_scraped", "'old' AS name"), target)
    for run in range(1, MAX_CHANGES + 2):
        upsert_latest(spark.createDataFrame([(run % 3, run, day, f"run {run}"), (5000 + run, run, day, "new")], schema), target)
        if run == 2:
            assert spark.read.parquet(f"{target}/changes-00000003").count() == 2
    assert [n for n in sorted(os.listdir(target)) if n.startswith("version")] == ["version-00000001", f"version-{MAX_CHANGES + 2:08d}"]
    current = {r["id"]: r["name"] for r in read_current(spark, target).collect()}
    assert len(current) == 5000 + MAX_CHANGES + 1
    assert {current[i] for i in range(3)} == {f"run {run}" for run in range(MAX_CHANGES - 1, MAX_CHANGES + 2)}
