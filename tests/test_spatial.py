"""Point-in-polygon matching: hand-made shapes and a brute-force cross-check."""

import json
import math
import random

import pytest
from pyspark.sql import functions as F

from rentlens.operators.spatial import points_in_regions, polygon_area, region_geometries
from rentlens.plans import boundaries


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _shapes(spark, features):
    rows = [
        ("c.geojson", i, name, kind, json.dumps({"type": kind, "coordinates": coords}), "{}")
        for i, (name, kind, coords) in enumerate(features)
    ]
    return spark.createDataFrame(
        rows, "collection string, feature_pos int, name string, geometry_type string, geometry string, properties string"
    )


FEATURES = [
    # A with a hole in the middle, overlapping B on 3..4
    ("A", "Polygon", [_square(0, 0, 4, 4), _square(1, 1, 2, 2)]),
    ("B", "Polygon", [_square(3, 0, 6, 4)]),
    # C in two parts
    ("C", "MultiPolygon", [[_square(10, 10, 11, 11)], [[[20, 20], [22, 20], [21, 22], [20, 20]]]]),
    # an older feature named B that the later one replaces
    ("D", "Polygon", [_square(50, 50, 51, 51)]),
]

POINTS = [
    ("inside A", 0.5, 0.5, ["A"]),
    ("on A edge", 0.0, 2.0, []),
    ("on A vertex", 4.0, 4.0, []),
    ("in A hole", 1.5, 1.5, []),
    ("on hole edge", 1.0, 1.5, []),
    ("overlap", 3.5, 2.0, ["A", "B"]),
    ("on B edge inside A", 3.0, 2.0, ["A"]),
    ("C part 1", 10.5, 10.5, ["C"]),
    ("C part 2", 21.0, 21.0, ["C"]),
    ("C part 2 slanted edge", 20.5, 21.0, []),
    ("outside", 30.0, 30.0, []),
    ("no coordinates", None, 1.0, []),
]


@pytest.mark.parametrize("cell_size", [None, 1.0 / 16, 0.5, 7.0])
def test_hand_made_shapes(spark, cell_size):
    regions = region_geometries(_shapes(spark, FEATURES), cell_size)
    points = spark.createDataFrame([(p[0], p[1], p[2]) for p in POINTS], "label string, longitude double, latitude double")
    got = {}
    for r in points_in_regions(points, regions).collect():
        got.setdefault(r["label"], []).append(r["region"])
    for label, _, _, expected in POINTS:
        assert sorted(got.get(label, [])) == expected, label


def test_later_feature_replaces_earlier(spark):
    shapes = _shapes(spark, [("R", "Polygon", [_square(0, 0, 1, 1)]), ("R", "Polygon", [_square(5, 5, 6, 6)])])
    regions = region_geometries(shapes)
    points = spark.createDataFrame([(0.5, 0.5), (5.5, 5.5)], "longitude double, latitude double")
    got = [(r["longitude"], r["region"]) for r in points_in_regions(points, regions).collect()]
    assert got == [(5.5, "R")]


def test_polygon_area(spark):
    regions = region_geometries(_shapes(spark, FEATURES))
    areas = {r["region"]: r["a"] for r in regions.select("region", polygon_area("polygons").alias("a")).collect()}
    assert regions.cell_size == 0.25
    assert areas == {"A": 15.0, "B": 12.0, "C": 3.0, "D": 1.0}


def _inside_ring(x, y, ring):
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _on_ring(x, y, ring):
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
        if cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return True
    return False


def _contains(polygons, x, y):
    for rings in polygons:
        if any(_on_ring(x, y, r) for r in rings):
            continue
        if _inside_ring(x, y, rings[0]) and not any(_inside_ring(x, y, h) for h in rings[1:]):
            return True
    return False


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_counts_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shapes = spark.read.parquet(f"{data_dir}/region_shapes.parquet").collect()
    latest = {}
    for s in shapes:
        key = (s["collection"], s["name"])
        if key not in latest or s["feature_pos"] > latest[key]["feature_pos"]:
            latest[key] = s
    polygons = {}
    for (_, name), s in latest.items():
        g = json.loads(s["geometry"])
        polygons.setdefault(name, []).extend([g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"])
    points = spark.read.parquet(f"{data_dir}/listing_snapshots.parquet").select("longitude", "latitude").collect()
    expected = {name: 0 for name in polygons}
    for p in points:
        if p["longitude"] is None or p["latitude"] is None:
            continue
        for name, polys in polygons.items():
            if _contains(polys, p["longitude"], p["latitude"]):
                expected[name] += 1
    got = {r["region"]: r["n"] for r in boundaries.listings_per_region(spark, data_dir).collect()}
    assert got == expected


def test_shuffled_join_gives_the_same_pairs(spark):
    import dataclasses

    regions = region_geometries(_shapes(spark, FEATURES))
    points = spark.createDataFrame([(p[0], p[1], p[2]) for p in POINTS], "label string, longitude double, latitude double")
    broadcast = sorted(tuple(r) for r in points_in_regions(points, regions).select("label", "region").collect())
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled_index = dataclasses.replace(regions, broadcast=False)
        joined = points_in_regions(points, shuffled_index)
        shuffled = sorted(tuple(r) for r in joined.select("label", "region").collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert shuffled == broadcast


def test_neighbourhood_region_mismatch_matches_brute_force(spark, sf001):
    data_dir = sf001
    shapes = spark.read.parquet(f"{data_dir}/region_shapes.parquet").collect()
    latest = {}
    for s in shapes:
        key = (s["collection"], s["name"])
        if key not in latest or s["feature_pos"] > latest[key]["feature_pos"]:
            latest[key] = s
    polygons = {}
    for (_, name), s in latest.items():
        g = json.loads(s["geometry"])
        polygons.setdefault(name, []).extend([g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"])
    names = {}
    for a in spark.read.parquet(f"{data_dir}/region_aliases.parquet").collect():
        if a["source"] == "listing" and a["aliases"] is not None:
            for alias in a["aliases"].split(";"):
                names.setdefault(alias, set()).add(a["region_name"])
    rows = {
        (r["id"], r["scrape_id"], r["neighbourhood_cleansed"], r["longitude"], r["latitude"])
        for r in spark.read.parquet(f"{data_dir}/listing_snapshots.parquet").collect()
        if r["longitude"] is not None and r["latitude"] is not None
    }
    expected = set()
    for id_, run, hood, x, y in rows:
        inside = {n for n, polys in polygons.items() if _contains(polys, x, y)}
        named = names.get(hood, set())
        if (inside or named) and not (inside & named):
            expected.add((id_, run, hood, ";".join(sorted(inside)), ";".join(sorted(named))))
    got = {
        (r["id"], r["scrape_id"], r["neighbourhood_cleansed"], r["point_regions"], r["name_regions"])
        for r in boundaries.neighbourhood_region_mismatch(spark, data_dir).collect()
    }
    assert got == expected


def test_a_very_large_region_adds_few_cells(spark):
    small = [(f"S{i}", "Polygon", [_square(i, 0, i + 1, 1)]) for i in range(9)]
    # An island of the large region lies inside it, so a point there must still match once.
    large = ("L", "MultiPolygon", [[_square(-500, -500, 500, 500)], [_square(2.25, 0.25, 2.75, 0.75)]])
    regions = region_geometries(_shapes(spark, [*small, large]))
    assert regions.levels > 1
    assert regions.cells.where("region = 'L'").count() < 3000
    points = spark.createDataFrame(
        [(0, 2.5, 0.5), (1, -499.5, 3.0), (2, 500.0, 1.0), (3, 8.5, 0.5), (4, 700.0, 0.0), (5, 1.0, 0.5)], "id int, longitude double, latitude double"
    )
    found = sorted((r["id"], r["region"]) for r in points_in_regions(points, regions).collect())
    assert found == [(0, "L"), (0, "S2"), (1, "L"), (3, "L"), (3, "S8"), (5, "L")]


def _star(rng, n, x, y):
    """A simple polygon around (x, y) whose vertices lie on a coarse lattice, so many share a line with cell borders."""
    angles = sorted({rng.uniform(0, 2 * math.pi) for _ in range(n)})
    ring = [[x + round(rng.uniform(4, 16) * math.cos(a)) / 8, y + round(rng.uniform(4, 16) * math.sin(a)) / 8] for a in angles]
    return [*ring, ring[0]]


def test_cells_keep_their_own_edges_only(spark):
    rng = random.Random(6)
    shapes = {f"s{i}": [_star(rng, 40, i % 3, i // 3)] for i in range(6)}
    shapes["holed"] = [_square(0, 0, 4, 4)[0], _star(rng, 30, 2, 2)] if isinstance(_square(0, 0, 4, 4)[0][0], list) else None
    shapes = {name: rings for name, rings in shapes.items() if rings}
    rows = [(name, "Polygon", rings) for name, rings in shapes.items()]
    points = [(i, rng.randrange(-24, 56) / 8, rng.randrange(-24, 56) / 8) for i in range(1500)]
    points += [(i, rng.uniform(-3, 7), rng.uniform(-3, 7)) for i in range(1500, 3000)]
    frame = spark.createDataFrame(points, "id int, longitude double, latitude double")
    expected = {(i, name) for i, x, y in points for name, rings in shapes.items() if _contains([rings], x, y)}
    kept = {}
    for size in (0.5, 0.125):
        regions = region_geometries(_shapes(spark, rows), size)
        assert {(r["id"], r["region"]) for r in points_in_regions(frame, regions).collect()} == expected
        kept[size] = regions.cells.selectExpr("sum(aggregate(parts, 0, (a, p) -> a + size(p.edges) + size(p.turns))) AS n").first()["n"]
    # Cells a quarter as wide meet a line four times as often.
    assert kept[0.125] < 4.5 * kept[0.5]
