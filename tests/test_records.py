"""Records of files that are cut in the middle of quoted cells, strings and objects."""

import json
import os
import random
from contextlib import contextmanager

import pytest

from rentlens.sources.files import read_geojson_features, read_wide_csv, read_multiline_csv


@contextmanager
def splits_of(spark, size):
    """Read files in splits of about ``size`` bytes."""
    names = {"spark.sql.files.maxPartitionBytes": size, "spark.sql.files.openCostInBytes": 1}
    before = {name: spark.conf.get(name) for name in names}
    for name, value in names.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def _cell(rng):
    text = "".join(rng.choice(['"', "\n", ",", "\r\n", "a", "é", " ", "b\n\n"]) for _ in range(rng.randrange(12)))
    return '"' + text.replace('"', '""') + '"', text


@pytest.mark.parametrize("size, block", [(900, 100), (1301, 1), (1 << 27, 1 << 25)])
def test_csv_records_do_not_depend_on_the_splits(spark, tmp_path, size, block):
    rng = random.Random(size)
    expected = []
    for name in ("a", "b", "c"):
        lines = ['id,"first\nname",last']
        for i in range(60 if name != "c" else 0):
            (one, text_1), (two, text_2) = _cell(rng), _cell(rng)
            lines += [f"{i},{one},{two}", *([""] if i % 9 == 0 else [])]
            expected.append((i, text_1, text_2))
        (tmp_path / f"{name}.csv").write_bytes(("\r\n" if name == "b" else "\n").join(lines).encode() + b"\n" * (name == "a"))
    schema = spark.createDataFrame([], "id int, one string, two string").schema
    kept = {"nullValue": "\0", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    with splits_of(spark, size):
        found = read_wide_csv(spark, str(tmp_path), schema, large_file=0, block_bytes=block, **kept)
        assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_whole_file_reader_agrees(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,t,n\n1,"one ""quoted""\nline two ",5\n\n2,plain,\n3,"",x\n4\n5,a,6,7\n')
    schema = spark.createDataFrame([], "id int, t string, n int").schema
    large = read_wide_csv(spark, str(tmp_path), schema, large_file=0)
    for small in (read_wide_csv(spark, str(tmp_path), schema), read_multiline_csv(spark, str(tmp_path), schema)):
        assert sorted(map(str, large.collect())) == sorted(map(str, small.collect())) and small.count() == 5


@pytest.mark.parametrize("size, block", [(2100, 1), (1 << 27, 1 << 25)])
@pytest.mark.parametrize("indent", [None, 2])
def test_features_do_not_depend_on_the_splits(spark, tmp_path, size, block, indent):
    rng = random.Random(1)
    expected = {}
    for name in ("one", "two", "none"):
        features = []
        for i in range(25 if name != "none" else 0):
            label = "".join(rng.choice(['"', "\\", "}", "{", "]", "x", "é", ": {", "\n"]) for _ in range(8))
            shape = {"type": "Polygon", "coordinates": [[[i, 0], [i + 1, 0.5], [i, 1], [i, 0]]]}
            features.append({"type": "Feature", "properties": {"name": label, "deep": {"a": [{"b": {}}]}}, "geometry": shape})
            expected[f"{name}.geojson", i] = (label, json.dumps(shape))
        other = {"type": "name", "properties": {"name": "outside", "more": {"a": {"b": 1}}}}
        whole = {"type": "FeatureCollection", "crs": other, "features": features, "after": other, "bbox": [1, 2]}
        (tmp_path / f"{name}.geojson").write_text(json.dumps(whole, indent=indent) + "\n")
    with splits_of(spark, size):
        rows = read_geojson_features(spark, str(tmp_path), large_file=0 if size < 1 << 20 or indent else 1 << 20, block_bytes=block).collect()
    assert len(rows) == len(expected)
    for row in rows:
        name, shape = expected[row.collection, row.feature_pos]
        assert (row.name, row.geometry_type, json.loads(row.geometry)) == (name, "Polygon", json.loads(shape))


def test_large_file_is_read_by_several_tasks(spark, tmp_path):
    path = tmp_path / "big.csv"
    path.write_text("id,t\n" + "".join(f'{i},"line\n{i}"\n' for i in range(5000)))
    schema = spark.createDataFrame([], "id int, t string").schema
    with splits_of(spark, os.path.getsize(path) // 7):
        blocks = read_wide_csv(spark, str(tmp_path), schema, large_file=0, block_bytes=4000)
        assert blocks.count() == 5000
        scan = spark.read.text(str(path))
        assert scan.rdd.getNumPartitions() >= 7


def test_records_of_large_files_are_cut_once(spark, tmp_path):
    (tmp_path / "x.csv").write_text('id,t\n1,"line\none"\n2,b\n')
    schema = spark.createDataFrame([], "id int, t string").schema
    rows = read_wide_csv(spark, str(tmp_path), schema, large_file=0, block_bytes=1)
    assert sorted(map(tuple, rows.collect())) == [(1, "line\none"), (2, "b")]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
