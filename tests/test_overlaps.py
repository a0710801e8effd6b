"""Shared areas of polygons: hand-made shapes, and random ones against a fine grid."""

import json
import math
import random

import pytest

from rentlens.operators.overlaps import overlapping_regions, shared_area


def _square(x0, y0, x1, y1):
    return [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]


def _holds(polygons, x, y):
    def odd(ring):
        return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in zip(ring, ring[1:])) % 2

    return any(sum(map(odd, rings)) % 2 for rings in polygons)


def test_hand_made_shapes():
    frame = [[_square(0, 0, 4, 4), _square(1, 1, 3, 3)]]
    assert shared_area(frame, frame) == pytest.approx(12)
    assert shared_area(frame, [[_square(1.5, 1.5, 2.5, 2.5)]]) == 0
    assert shared_area(frame, [[_square(2, 2, 6, 6)[::-1]]]) == pytest.approx(3)
    assert shared_area(frame, [[_square(4, 0, 5, 4)]]) == 0
    # Parts that overlap each other count once.
    assert shared_area([[_square(0, 0, 2, 2)], [_square(1, 0, 3, 2)]], [[_square(0, 0, 9, 9)]]) == pytest.approx(6)
    assert shared_area([[[[0, 0], [2, 2], [0, 2], [0, 0]]]], [[[[0, 0], [2, 0], [0, 2], [0, 0]]]]) == pytest.approx(1)


def test_random_shapes_match_a_grid():
    rng = random.Random(1)

    def star():
        x, y = rng.uniform(3, 7), rng.uniform(3, 7)
        ring = [[x + (r := rng.uniform(1, 3)) * math.cos(a / 2), y + r * math.sin(a / 2)] for a in range(12)]
        return [[[*ring, ring[0]]]]

    for _ in range(5):
        a, b = star(), star()
        counted = sum(_holds(a, i / 20 + 0.025, j / 20 + 0.025) and _holds(b, i / 20 + 0.025, j / 20 + 0.025) for i in range(200) for j in range(200))
        assert shared_area(a, b) == pytest.approx(counted / 400, abs=0.15)


@pytest.mark.parametrize("max_boxes", [2, 100])
def test_pairs_are_found_once(spark, max_boxes):
    shapes = {("m", "a"): _square(0, 0, 2, 2), ("m", "b"): _square(1, 1, 3, 3), ("k", "b"): _square(1, 1, 2, 2), ("m", "c"): _square(2, 0, 3, 1), ("z", "far"): _square(8, 8, 9, 9)}
    rows = [(*key, json.dumps({"type": "Polygon", "coordinates": [ring]})) for key, ring in shapes.items()]
    found = overlapping_regions(spark.createDataFrame(rows, "collection string, name string, geometry string"), max_boxes=max_boxes)
    assert sorted(map(tuple, found.collect())) == [
        ("k", "b", "m", "a", 1.0, 1.0, 0.25), ("k", "b", "m", "b", 1.0, 1.0, 0.25), ("m", "a", "m", "b", 1.0, 0.25, 0.25),
    ]
