"""The nearest region against a comparison of every point with every edge."""

import json
import math
import random

import numpy as np
import pytest

from rentlens.operators.spatial import MAX_BOXES, BoxTree, nearest_region, region_geometries


def _distance(rings, x, y):
    best = math.inf
    for ring in rings:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
            dx, dy = x2 - x1, y2 - y1
            t = max(0.0, min(1.0, ((x - x1) * dx + (y - y1) * dy) / (dx * dx + dy * dy))) if dx or dy else 0.0
            best = min(best, math.hypot(x - x1 - t * dx, y - y1 - t * dy))
    return best


def _square(x, y, side):
    return [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]


def _shapes(spark, regions):
    rows = [
        ("map", i, name, "Polygon", json.dumps({"type": "Polygon", "coordinates": rings}))
        for i, (name, rings) in enumerate(regions.items())
    ]
    return spark.createDataFrame(
        rows, "collection string, feature_pos int, name string, geometry_type string, geometry string"
    )


@pytest.mark.parametrize("max_boxes", [5, MAX_BOXES])
def test_matches_every_edge_comparison(spark, max_boxes):
    rng = random.Random(5)
    regions = {f"r{i}": [_square(rng.uniform(-3, 3), rng.uniform(-3, 3), 0.1)] for i in range(40)}
    # A region 300 times as wide as the others, far away, and one with a hole.
    regions["wide"] = [_square(10.0, -15.0, 30.0)]
    regions["ring"] = [_square(-9.0, -9.0, 4.0), _square(-8.0, -8.0, 2.0)]
    points = [(i, rng.uniform(-10, 10), rng.uniform(-10, 10)) for i in range(400)]
    points += [(i, rng.uniform(-3, 3), rng.uniform(-3, 3)) for i in range(400, 700)]
    points += [(700, -7.0, -7.1), (701, 1e6, 1e6), (702, -170.0, 0.0), (703, 0.0, 89.0), (704, 9.999, 0.0)]

    def inside(x, y):
        return any(
            sum(r[0][0] < x < r[1][0] and r[0][1] < y < r[2][1] for r in rings) == 1 for rings in regions.values()
        )

    points = [p for p in points if not inside(p[1], p[2])]
    found = nearest_region(
        spark.createDataFrame(points, "id int, longitude double, latitude double"),
        region_geometries(_shapes(spark, regions)),
        ["id"],
        max_boxes=max_boxes,
    )
    got = {r["id"]: r for r in found.collect()}
    assert len(got) == len(points)
    for i, x, y in points:
        distances = {name: _distance(rings, x, y) for name, rings in regions.items()}
        least = min(distances.values())
        assert math.isclose(got[i]["distance"], least, rel_tol=1e-9, abs_tol=1e-9)
        assert distances[got[i]["region"]] <= least + 1e-8


def test_far_points_measure_few_regions():
    rng = np.random.default_rng(4)
    corners = rng.uniform(-50, 50, (2000, 2))
    tree = BoxTree(np.hstack([corners, corners + 0.5]))
    x, y = rng.uniform(500, 900, 300), rng.uniform(-900, 900, 300)
    point, _ = tree.closest(x, y, 1e-9)
    assert set(point) == set(range(300)) and len(point) < 5 * 300


def test_ties_go_to_the_smallest_name(spark):
    regions = {"b": [_square(0.0, 0.0, 1.0)], "B": [_square(2.0, 0.0, 1.0)], "é": [_square(1.0, 1.0, 1.0)]}
    points = spark.createDataFrame([(1, 1.5, 0.5), (2, 1.0, 1.0)], "id int, longitude double, latitude double")
    found = nearest_region(points, region_geometries(_shapes(spark, regions)), ["id"])
    assert {tuple(r) for r in found.collect()} == {(1, "B", 0.5), (2, "b", 0.0)}


def test_no_regions_give_no_rows(spark):
    points = spark.createDataFrame([(1, 1.5, 0.5)], "id int, longitude double, latitude double")
    assert nearest_region(points, region_geometries(_shapes(spark, {"a": []}).where("false")), ["id"]).count() == 0
