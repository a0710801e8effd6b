"""Jobs from raw files to published files, on small files the tests write."""

import json
import os

import pytest

from rentlens.plans.boundaries import listings_per_region
from rentlens.plans.ingest import transcode_survey_exports
from rentlens.plans.published import region_counts_from_files, region_map_layers, rent_from_survey_files
from rentlens.plans.rents import rent_by_region
from rentlens.sources.schemas import SURVEY_CELLS
from rentlens.sources.versioned import current_path


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding, newline="") as fh:
        fh.write(text)


def _text_files(root):
    return [os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.startswith("part-")]


def _export(rows):
    """A made-up survey export: two titles, a header, ``area,total`` rows and nine notes, one of them blank."""
    data = [f"{area},,,,,,,,,{total},a ," for area, total in rows]
    return "\n".join(["Title", "October", ",".join(SURVEY_CELLS), *data, "Notes", "", *"abcdefg"]) + "\n"


def test_rent_from_raw_exports(spark, tmp_path):
    average = [("Côte", '"1,000"'), ("Côte", "2000"), ('"East ""A"", or\nB"', "900"), ("Nowhere", "1"), ("Hid", "**")]
    median = [("Côte", "1100"), ('"East ""A"", or\nB"', "800"), ("Hid", "700"), ("Median only", "5")]
    _write(f"{tmp_path}/in/m/average_rent_oct-2022.csv", _export(average), "latin-1")
    _write(f"{tmp_path}/in/m/median_rent_oct-2022.csv", _export(median), "latin-1")
    names = 'region_name,aliases\nNorth,Côte;Hid\n"South ""S""","East ""A"", or\nB;Hid"\nVoid,\n'
    _write(f"{tmp_path}/names.csv", names)
    out, copies = f"{tmp_path}/rents", f"{tmp_path}/copies"

    rents = rent_from_survey_files(spark, f"{tmp_path}/in", f"{tmp_path}/names.csv", out, copies)
    # North: (1100 + 1100 + 700) / 3 and (1000 + 2000) / 2, as the hidden average does not count.
    assert {tuple(r) for r in rents.collect()} == {
        ("North", 2022, 2900 / 3, 1500.0),
        ('South "S"', 2022, 750.0, 900.0),
    }
    assert len(_text_files(out)) == 1
    written = sorted(open(f, encoding="utf-8", newline="").read() for f in _text_files(copies))
    expected = ["\n".join(_export(rows).split("\n")[2:-10]) + "\n" for rows in (average, median)]
    assert written == sorted(expected)
    with pytest.raises(FileExistsError):
        rent_from_survey_files(spark, f"{tmp_path}/in", f"{tmp_path}/names.csv", out)


def test_each_export_gets_one_utf8_copy(spark, tmp_path):
    cells = ",".join([""] * 11)
    texts = {
        "m/average_rent_oct-2022.csv": f'{",".join(SURVEY_CELLS)}\n" Ñandú ""P""",{cells[1:]}\n"",{cells[1:]}\n',
        "m/long.csv": ",".join(SURVEY_CELLS) + "\n" + "".join(f"Côte {i},{i},{cells[2:]}\n" for i in range(1, 2501)),
    }
    for name, text in texts.items():
        _write(f"{tmp_path}/in/{name}", text, "latin-1")
    rows = transcode_survey_exports(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert sorted(open(f, encoding="utf-8").read() for f in _text_files(f"{tmp_path}/out")) == sorted(texts.values())
    short = sorted((r["line_no"], r["area"], r["bachelor"]) for r in rows if r["release"] != "m/long.csv")
    assert short == [(1, ' Ñandú "P"', None), (2, "", None)]
    long = [r for r in rows if r["release"] == "m/long.csv"]
    assert len(long) == 2500
    assert all(r["area"] == f"Côte {r['line_no']}" and r["bachelor"] == str(r["line_no"]) for r in long)


def _feature(name, x, side):
    ring = [[x, 0], [x + side, 0], [x + side, side], [x, side], [x, 0]]
    return {"type": "Feature", "properties": {"name": name}, "geometry": {"type": "Polygon", "coordinates": [ring]}}


def test_region_counts_keep_files_apart(spark, tmp_path):
    files = {
        "a.geojson": [_feature("R", 5, 1), _feature("S", 2, 1), _feature("R", 0, 1)],  # the later R is current
        "b.geojson": [_feature("R", 0, 3)],
    }
    for name, features in files.items():
        _write(f"{tmp_path}/maps/{name}", json.dumps({"type": "FeatureCollection", "features": features}))
    _write(f"{tmp_path}/points.csv", "x,y\n0.5,0.5\n0.5,0.5\n0.5,1.5\n1,0.5\n,0.5\nNaN,0.5\nword,0.5\n0.5,5.5\n")
    counts = region_counts_from_files(spark, f"{tmp_path}/points.csv", f"{tmp_path}/maps", f"{tmp_path}/out")
    assert {tuple(r) for r in counts.collect()} == {("a.geojson", "R", 2), ("a.geojson", "S", 0), ("b.geojson", "R", 4)}
    objects = [json.loads(open(f).read()) for f in _text_files(f"{tmp_path}/out")]
    assert sorted(objects, key=len) == [{"R": 4}, {"R": 2, "S": 0}]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_map_layers_repeat_counts_rents_and_features(spark, request, folder, tmp_path):
    data_dir, out = request.getfixturevalue(folder), f"{tmp_path}/map"
    region_map_layers(spark, data_dir, out)
    layers = {r["region"]: r for r in region_map_layers(spark, data_dir, out).collect()}
    assert {name: r["n"] for name, r in layers.items()} == {r[0]: r[1] for r in listings_per_region(spark, data_dir).collect()}
    latest = {}
    for r in sorted(rent_by_region(spark, data_dir).collect(), key=lambda r: r["survey_year"]):
        latest[r["region_name"]] = (r["survey_year"], r["average_rent"], r["median_rent"])
    for name, r in layers.items():
        assert (r["survey_year"], r["average_rent"], r["median_rent"]) == latest.get(name, (None, None, None))

    shapes = {(r["collection"], r["name"]): r for r in spark.read.parquet(f"{data_dir}/region_shapes.parquet").orderBy("feature_pos").collect()}
    files = _text_files(current_path(spark, out))
    assert len(files) == len({c for c, _ in shapes})
    features = [f for path in files for f in json.loads(open(path, encoding="utf-8").read())["features"]]
    assert len(features) == len(shapes)
    by_name = {name: shape for (_, name), shape in shapes.items()}
    for feature in features:
        shape, row = by_name[feature["properties"]["name"]], layers[feature["properties"]["name"]]
        assert feature["geometry"] == json.loads(shape["geometry"])
        added = {c: row[c] for c in ("n", "survey_year", "average_rent", "median_rent")}
        assert feature["properties"] == json.loads(shape["properties"]) | added
