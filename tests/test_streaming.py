"""Streams over files arriving in waves give the batch result, across restarts."""

import datetime
import tempfile

from pyspark.sql import functions as F

from rentlens.operators.listings import clean_listing_rows, latest_per_listing
from rentlens.sources.schemas import LISTING_SCHEMA
from rentlens.streaming import listings as streams
from rentlens.streaming.common import file_stream
from tests.compare import normalise

D = datetime.date


def _row(id, scrape_id, last_scraped, price, room="Entire home/apt", lat=0.5, lon=0.5, name="n"):
    row = {f.name: None for f in LISTING_SCHEMA.fields}
    row.update(
        id=id, scrape_id=scrape_id, last_scraped=last_scraped, price=price, room_type=room, latitude=lat,
        longitude=lon, name=name, number_of_reviews=1, neighbourhood_cleansed="X",
    )
    return tuple(row[f.name] for f in LISTING_SCHEMA.fields)


# Made-up scrape rows in three waves: repeats arrive late, one listing's older
# row arrives after its newer one, and some prices are missing or malformed.
WAVES = [
    [_row(1, 100, D(2023, 3, 1), "$100.00"), _row(2, 100, D(2023, 3, 1), None, room="Private room")],
    [_row(1, 200, D(2023, 6, 1), "$1,250.75"), _row(3, 200, D(2023, 6, 3), "oops"), _row(2, 300, D(2023, 9, 1), "$80")],
    [_row(1, 100, D(2023, 3, 1), "$100.00"), _row(2, 200, D(2023, 6, 1), "$90", room="Private room"), _row(4, 300, D(2023, 9, 2), "$70", lat=None)],
]


def _deliver(spark, folder, wave):
    spark.createDataFrame(WAVES[wave], LISTING_SCHEMA).coalesce(1).write.parquet(f"{folder}/wave{wave}")


def _source(spark, folder):
    return file_stream(spark, folder, LISTING_SCHEMA, recursiveFileLookup="true")


def _all_rows(spark, upto):
    return spark.createDataFrame([r for w in WAVES[: upto + 1] for r in w], LISTING_SCHEMA)


def _run_waves(spark, job, key_cols, expected):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    for wave in range(len(WAVES)):
        _deliver(spark, folder, wave)
        got = job(spark, folder, out, ckpt, source=_source(spark, folder))
        assert normalise(got.select(*key_cols).collect()) == normalise(expected(wave).select(*key_cols).collect()), wave
    # A restart with nothing new changes nothing.
    got = job(spark, folder, out, ckpt, source=_source(spark, folder))
    assert normalise(got.select(*key_cols).collect()) == normalise(expected(len(WAVES) - 1).select(*key_cols).collect())


def test_clean_stream_appends_each_row_once(spark):
    cols = ["id", "scrape_id", "price", "host_response_rate"]
    _run_waves(spark, streams.clean_listings_stream, cols, lambda w: clean_listing_rows(_all_rows(spark, w)))


def test_dedupe_stream_drops_late_repeats(spark):
    cols = ["id", "scrape_id", "price"]
    _run_waves(spark, streams.dedupe_listings_stream, cols, lambda w: _all_rows(spark, w).dropDuplicates(["id", "scrape_id"]))


def test_current_stream_never_goes_back(spark):
    cols = ["id", "scrape_id", "last_scraped", "price"]
    _run_waves(spark, streams.current_listings_stream, cols, lambda w: latest_per_listing(_all_rows(spark, w)))


def test_price_trend_stream_counts_late_rows_in_their_quarter(spark):
    def expected(w):
        clean = clean_listing_rows(_all_rows(spark, w))
        entire = F.when(F.col("room_type").contains("Entire"), F.col("price"))
        return clean.groupBy(F.trunc("last_scraped", "quarter").alias("snapshot")).agg(
            F.coalesce(F.avg("price"), F.lit(0.0)).alias("avg_price"), F.coalesce(F.avg(entire), F.lit(0.0)).alias("avg_price_entire")
        )

    _run_waves(spark, streams.price_trend_stream, ["snapshot", "avg_price", "avg_price_entire"], expected)


def test_backlog_in_bounded_batches(spark):
    folder = tempfile.mkdtemp(prefix="arrivals-")
    for wave in range(len(WAVES)):
        _deliver(spark, folder, wave)
    out = tempfile.mkdtemp(prefix="stream-out-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    source = file_stream(spark, folder, LISTING_SCHEMA, recursiveFileLookup="true", max_files_per_trigger=1)
    got = streams.dedupe_listings_stream(spark, folder, out, ckpt, source=source)
    expected = _all_rows(spark, len(WAVES) - 1).dropDuplicates(["id", "scrape_id"])
    cols = ["id", "scrape_id", "price"]
    assert normalise(got.select(*cols).collect()) == normalise(expected.select(*cols).collect())
    import os

    assert len([n for n in os.listdir(f"{ckpt}/commits") if not n.startswith(".")]) == len(WAVES)


def test_region_count_stream_across_waves(spark):
    import json

    from rentlens.operators.spatial import region_geometries
    from rentlens.plans.boundaries import region_counts

    def square(x0, y0, x1, y1):
        return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]

    # Made-up boundaries: A holds the point (0.5, 0.5) used by every wave's rows; B is empty.
    shapes = spark.createDataFrame(
        [
            ("c.geojson", 0, "A", "Polygon", json.dumps({"type": "Polygon", "coordinates": [square(0, 0, 1, 1)]}), "{}"),
            ("c.geojson", 1, "B", "Polygon", json.dumps({"type": "Polygon", "coordinates": [square(5, 5, 6, 6)]}), "{}"),
        ],
        "collection string, feature_pos int, name string, geometry_type string, geometry string, properties string",
    )
    tables = tempfile.mkdtemp(prefix="tables-")
    shapes.write.parquet(f"{tables}/region_shapes.parquet")
    folder = tempfile.mkdtemp(prefix="arrivals-")
    out = tempfile.mkdtemp(prefix="stream-out-") + "/t"
    ckpt = tempfile.mkdtemp(prefix="stream-ckpt-")
    index = region_geometries(shapes)
    for wave in range(len(WAVES)):
        _deliver(spark, folder, wave)
        got = streams.listings_per_region_stream(spark, tables, out, ckpt, source=_source(spark, folder))
        expected = region_counts(_all_rows(spark, wave), index)
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect()), wave
    again = streams.listings_per_region_stream(spark, tables, out, ckpt, source=_source(spark, folder))
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in expected.collect())
    assert dict(tuple(r) for r in again.collect())["B"] == 0
