"""Areas that polygons share.

Two regions are cut into vertical strips at every vertex and crossing, so that
no edges cross within a strip.  There the space between neighbouring edges is a
trapezoid, wholly inside or outside each region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.spatial import MAX_BOXES, BoxTree, polygons_from_geojson

LEAST_AREA = 1e-9


def _edges(polygons: list, region: int) -> np.ndarray:
    """Edges from left to right as ``x1, y1, x2, y2``, region and number of the polygon; upright ones are left out."""
    found = []
    for number, rings in enumerate(polygons):
        for ring in rings:
            points = np.array([p[:2] for p in ring], dtype=np.float64)
            both = np.hstack([points, np.roll(points, -1, axis=0)])
            turned = both[:, 0] > both[:, 2]
            both[turned] = both[turned][:, [2, 3, 0, 1]]
            found.append(np.column_stack([both, np.full((len(both), 2), (region, number))]))
    edges = np.concatenate(found) if found else np.zeros((0, 6))
    return edges[edges[:, 0] < edges[:, 2]]


def _crossings(edges: np.ndarray) -> np.ndarray:
    """Where edges cross each other, as x coordinates."""
    x1, y1, x2, y2 = edges[:, :4].T
    slope = (y2 - y1) / (x2 - x1)
    found = [np.zeros(0)]
    for i in range(len(edges) - 1):
        rest = slice(i + 1, None)
        steeper = slope[i] - slope[rest]
        with np.errstate(divide="ignore", invalid="ignore"):
            x = (y1[rest] - slope[rest] * x1[rest] - y1[i] + slope[i] * x1[i]) / steeper
        inside = (x > np.maximum(x1[i], x1[rest])) & (x < np.minimum(x2[i], x2[rest]))
        found.append(x[inside])
    return np.concatenate(found)


def shared_area(a: list, b: list) -> float:
    """Area inside both of two lists of polygons, each polygon being an outer ring and its holes."""
    edges = [_edges(a, 0), _edges(b, 1)]
    if not len(edges[0]) or not len(edges[1]):
        return 0.0
    left, right = max(e[:, 0].min() for e in edges), min(e[:, 2].max() for e in edges)
    edges = np.concatenate(edges)
    edges = edges[(edges[:, 2] > left) & (edges[:, 0] < right)]
    cuts = np.unique(np.concatenate([edges[:, 0], edges[:, 2], _crossings(edges), [left, right]]))
    cuts = cuts[(cuts >= left) & (cuts <= right)]
    total = 0.0
    for low, high in zip(cuts, cuts[1:]):
        middle = (low + high) / 2
        here = edges[(edges[:, 0] <= low) & (edges[:, 2] >= high)]
        y = here[:, 1] + (here[:, 3] - here[:, 1]) * (middle - here[:, 0]) / (here[:, 2] - here[:, 0])
        order = np.argsort(y, kind="stable")
        gaps = np.diff(y[order])
        covered = np.ones(len(gaps), dtype=bool)
        for region in (0, 1):
            # Each polygon is entered and left by turns; a region is where it is in any of its polygons.
            inside = np.zeros(len(gaps), dtype=bool)
            for number in np.unique(here[here[:, 4] == region, 5]):
                own = (here[order, 4] == region) & (here[order, 5] == number)
                inside |= (np.cumsum(own) % 2 == 1)[:-1]
            covered &= inside
        total += (high - low) * gaps[covered].sum()
    return float(total)


def overlapping_regions(features: DataFrame, least_area: float = LEAST_AREA, max_boxes: int = MAX_BOXES) -> DataFrame:
    """Pairs of regions (``collection``, ``name``, ``geometry``) that share an area, with its size.

    Only regions whose bounding boxes overlap are compared.  The boxes are looked up
    in each task, at most ``max_boxes`` at a time.
    """
    key = F.struct("collection", "name")
    shapes = features.select(key.alias("key"), polygons_from_geojson(F.col("geometry")).alias("polygons"))
    points = F.expr("flatten(flatten(polygons))")
    corners = [F.expr(f"{bound}(transform(flatten(flatten(polygons)), p -> p[{axis}]))") for bound in ("array_min", "array_max") for axis in (0, 1)]
    boxed = shapes.where(F.size(points) > 0).withColumn("box", F.array(*corners))
    parts = max(1, -(-boxed.count() // max_boxes))
    spark = features.sparkSession
    pair = T.StructType([T.StructField(c, boxed.schema["key"].dataType) for c in ("a", "b")])
    pairs = None
    for part in range(parts):
        rows = boxed.where(F.pmod(F.xxhash64("key"), F.lit(parts)) == part).select("key", "box").collect()
        if not rows:
            continue
        names = pa.array([r["key"].asDict() for r in rows], pa.struct([("collection", pa.string()), ("name", pa.string())]))
        known = spark.sparkContext.broadcast((BoxTree(np.array([r["box"] for r in rows])), names))

        def look_up(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            tree, names = known.value
            for batch in batches:
                if batch.num_rows:
                    own, other = tree.overlapping(batch.column(1).flatten().to_numpy().reshape(-1, 4))
                    yield pa.record_batch([batch.column(0).take(pa.array(own)), names.take(pa.array(other))], names=["a", "b"])

        found = boxed.select("key", "box").mapInArrow(look_up, pair).where("a < b")
        pairs = found if pairs is None else pairs.unionAll(found)
    areas = "overlap double, area_a double, area_b double"
    if pairs is None:
        pairs = spark.createDataFrame([], pair)

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            both = [(_plain(a), _plain(b)) for a, b in zip(frame["polygons_a"], frame["polygons_b"])]
            sizes = [(shared_area(a, b), shared_area(a, a), shared_area(b, b)) for a, b in both]
            yield frame[["collection_a", "region_a", "collection_b", "region_b"]].assign(
                **dict(zip(("overlap", "area_a", "area_b"), np.array(sizes).reshape(-1, 3).T))
            )

    sides = [shapes.select(F.col("key").alias(s), F.col("polygons").alias(f"polygons_{s}")) for s in ("a", "b")]
    joined = pairs.join(sides[0], "a").join(sides[1], "b").select(
        F.col("a.collection").alias("collection_a"), F.col("a.name").alias("region_a"),
        F.col("b.collection").alias("collection_b"), F.col("b.name").alias("region_b"), "polygons_a", "polygons_b",
    )
    measured = joined.repartition(*["collection_a", "region_a", "region_b"]).mapInPandas(
        measure, f"collection_a string, region_a string, collection_b string, region_b string, {areas}"
    )
    return measured.where(F.col("overlap") > least_area).select(
        "collection_a", "region_a", "collection_b", "region_b", F.col("overlap").alias("overlap_area"),
        (F.col("overlap") / F.col("area_a")).alias("share_a"), (F.col("overlap") / F.col("area_b")).alias("share_b"),
    )


def _plain(value):
    """Nested arrays as nested lists."""
    return [_plain(v) for v in value] if isinstance(value, (list, np.ndarray)) else value
