"""Tables stored as folders of part files, and raw files with quotes and blank lines."""

import os

import pytest

from rentlens.plans import listings, trends
from rentlens.sources.files import read_positional_csv
from rentlens.sources.versioned import publish_version, read_current
from rentlens.streaming import listings as streams


@pytest.fixture(scope="module")
def folder_tables(spark, sf001, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    for name in ("listing_snapshots", "region_shapes"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "stream, batch",
    [(streams.price_trend_stream, trends.price_trend), (streams.dedupe_listings_stream, listings.dedupe_listing_snapshots)],
)
def test_streams_read_folder_tables(spark, folder_tables, stream, batch):
    expected = batch(spark, folder_tables)
    found = stream(spark, folder_tables)
    assert found.count() > 0
    assert rows(found.select(*expected.columns)) == rows(expected)


def test_stream_without_a_table_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        streams.price_trend_stream(spark, str(tmp_path))


def test_publishing_twice_never_shows_a_row_twice(spark, tmp_path):
    target = str(tmp_path / "table")
    for _ in range(2):
        publish_version(spark.range(5), target)
    assert read_current(spark, target).count() == 5
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(target)


def test_report_lines_keep_quotes_and_positions(spark, tmp_path):
    # Made-up report lines.
    os.makedirs(tmp_path / "r")
    (tmp_path / "r" / "board-Mar2022.csv").write_text('TABLE 1,,\n\n"Lot ""A"", east",b,3\n')
    found = [(r["line_no"], r["c0"], r["c1"], r["c2"]) for r in read_positional_csv(spark, str(tmp_path / "r")).orderBy("line_no").collect()]
    assert found == [(1, "TABLE 1", None, None), (3, 'Lot "A", east', "b", "3")]
