"""Planar point-in-polygon matching of listings to boundary regions.

Boundaries arrive as GeoJSON ``Polygon`` or ``MultiPolygon`` text.  A point
is inside a region when some polygon of the region holds it in the interior
of its outer ring and outside every hole; points on any ring edge or vertex
are not inside.

The join runs in three steps, all in Spark's own expressions:

1. Each region becomes one row per grid cell that it reaches, holding the edges
   that decide for points in that cell, or a mark that the cell lies wholly inside.
2. Points are given their grid cell and equi-joined to the region cells, so
   a point only meets the few regions near it.  The region side grows with
   the map, not with the listings; when a check of its size on the data
   bounds it, it is broadcast and the point side is never shuffled for the
   match, and otherwise both sides are shuffled on the cell.
3. Each remaining pair is decided by an even-odd crossing count over the
   edges in the cell with exact cross products, plus an on-edge test.  What lies
   to the right of the cell counts by a few heights at which it turns the result.

The region nearest to a point outside all of them is found by the regions'
bounding boxes; only regions whose box could be the closest are measured.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Grid cell edge in coordinate units (degrees) when the data gives no better
# choice; powers of two keep cell borders exact in binary.
DEFAULT_CELL_SIZE = 1.0 / 64

_RINGS = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))


def current_features(shapes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``(collection, name)``: its feature with the highest position."""
    latest = F.max_by(F.struct("feature_pos", "geometry_type", "geometry", *keep), F.col("feature_pos"))
    return (
        shapes.groupBy("collection", "name")
        .agg(latest.alias("f"))
        .select(
            "collection",
            "name",
            F.col("f.feature_pos").alias("feature_pos"),
            F.col("f.geometry_type").alias("geometry_type"),
            F.col("f.geometry").alias("geometry"),
            *[F.col(f"f.{c}").alias(c) for c in keep],
        )
    )


def polygons_from_geojson(geometry: Column) -> Column:
    """GeoJSON geometry text to ``array<polygon>``, a polygon being rings of [x, y].

    A Polygon is wrapped in one more level so both geometry kinds share a type.
    """
    kind = F.get_json_object(geometry, "$.type")
    coords = F.get_json_object(geometry, "$.coordinates")
    text = F.when(kind == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))).otherwise(coords)
    return F.from_json(text, _RINGS)


# The geometry below is written as SQL text: Spark parses a long formula at once,
# while the same formula of Column objects takes a call for every operator.


def _ring_edges(ring: str) -> str:
    """Edges ``(x1, y1, x2, y2)`` between consecutive vertices, closing the ring."""
    following = f"{ring}[(i + 1) % size({ring})]"
    fields = f"'x1', {ring}[i][0], 'y1', {ring}[i][1], 'x2', {following}[0], 'y2', {following}[1]"
    return f"transform(sequence(0, size({ring}) - 1), i -> named_struct({fields}))"


def polygon_area(polygons: str) -> Column:
    """Planar area: per polygon, the outer ring's area minus its holes'."""
    # The shoelace formula, without a sign.
    ring_area = f"abs(aggregate({_ring_edges('ring')}, 0D, (sum, e) -> sum + e.x1 * e.y2 - e.x2 * e.y1)) / 2"
    inner = "aggregate(slice(areas, 2, size(areas)), 0D, (sum, a) -> sum + a)"
    outer_less_inner = f"transform(transform({polygons}, p -> transform(p, ring -> {ring_area})), areas -> areas[0] - {inner})"
    return F.expr(f"aggregate({outer_less_inner}, 0D, (sum, a) -> sum + a)")


def _span(bound: str, axis: int) -> str:
    """The smallest (``array_min``) or largest (``array_max``) coordinate of polygon ``p``."""
    return f"{bound}(transform(p[0], v -> v[{axis}]))"


#: The width or height of polygon ``p``, whichever is larger.
_EXTENT = "greatest(" + ", ".join(f"{_span('array_max', axis)} - {_span('array_min', axis)}" for axis in (0, 1)) + ")"


# Region tables are broadcast to every task only below these sizes, checked
# on the data; above them the joins fall back to shuffled equi-joins.
BROADCAST_MAX_CELLS = 2_000_000
BROADCAST_MAX_EDGES = 5_000_000


_POLYGON_EDGES = f"flatten(transform(p, ring -> {_ring_edges('ring')}))"


@dataclass(frozen=True)
class _IndexStats:
    median_extent: float | None
    max_extent: float
    n_polygons: int
    n_vertices: int
    total_length: float


def _index_stats(regions: DataFrame) -> _IndexStats:
    """Polygon extents and sizes of the region table, in one small job."""
    parts = regions.select(F.explode("polygons").alias("p"))
    edges = F.expr(_POLYGON_EDGES)
    length = "aggregate(edges, 0D, (sum, e) -> sum + abs(e.x2 - e.x1) + abs(e.y2 - e.y1))"
    parts = parts.select("p", edges.alias("edges"), F.expr(_EXTENT).alias("extent"))
    row = parts.agg(
        F.percentile_approx(F.when(F.col("extent") > 0, F.col("extent")), 0.5).alias("median"),
        F.max("extent").alias("max"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.size("edges")).alias("v"),
        F.sum(F.expr(length)).alias("length"),
    ).first()
    return _IndexStats(row["median"], row["max"] or 0.0, row["n"] or 0, row["v"] or 0, row["length"] or 0.0)


# Grid cells across a median polygon: finer cells leave more cells wholly
# inside a polygon, where points need no edge test.
CELLS_ACROSS = 8


# A region with more cells across than this is indexed by cells four times as
# wide, or sixteen times, and so on: its cells stay below about a thousand.
MAX_CELLS_ACROSS = 32


def _level_count(max_extent: float, size: float) -> int:
    """How many cell widths the regions need; 1 unless some are very large."""
    if max_extent <= size * MAX_CELLS_ACROSS:
        return 1
    return 1 + math.ceil(math.log2(max_extent / (size * MAX_CELLS_ACROSS)) / 2)


def _cell_size_for(stats: _IndexStats) -> float:
    """A power-of-two grid cell about an eighth of the median polygon's extent.

    Typical polygons then cover some tens of cells, most of them wholly
    inside, while a point still meets only the few regions around it.
    """
    if not stats.median_extent:
        return DEFAULT_CELL_SIZE
    return float(2.0 ** math.floor(math.log2(stats.median_extent / CELLS_ACROSS)))


@dataclass(frozen=True)
class RegionIndex:
    """Regions ready for point matching.

    ``shapes``: ``region, polygons`` (raw rings) and ``parts`` (one edge array
    per polygon, holes included); ``cells``: ``region, level, cx, cy, interior, parts``
    for every grid cell a polygon's bounding box covers that is not wholly
    outside it (``interior`` when wholly inside, else each polygon's ``edges`` in
    the cell and its ``turns``, see :func:`_turns`); ``cell_size``: the grid spacing
    of level 0, four times as wide on each next one; ``levels``: their number;
    ``broadcast``: whether the checked size allows sending both to every task.
    """

    shapes: DataFrame
    cells: DataFrame
    cell_size: float
    broadcast: bool = True
    levels: int = 1

    def select(self, *cols):
        return self.shapes.select(*cols)


def _cross(e: str, x: str, y: str) -> str:
    return f"(({e}.x2 - {e}.x1) * ({y} - {e}.y1) - ({e}.y2 - {e}.y1) * ({x} - {e}.x1))"


def _on_edge(e: str, x: str, y: str) -> str:
    within = f"{x} BETWEEN least({e}.x1, {e}.x2) AND greatest({e}.x1, {e}.x2) AND {y} BETWEEN least({e}.y1, {e}.y2) AND greatest({e}.y1, {e}.y2)"
    return f"({_cross(e, x, y)} = 0 AND {within})"


def _crosses_right(e: str, x: str, y: str) -> str:
    """Whether the ray from (x, y) toward +x crosses the edge."""
    return f"((({e}.y1 > {y}) != ({e}.y2 > {y})) AND (({_cross(e, x, y)} > 0) = ({e}.y2 > {e}.y1)))"


def _touches_cell(e: str) -> str:
    """Whether an edge meets the closed grid cell from (x0, y0) to (x1, y1).

    It does if the bounding boxes overlap and the edge's line does not leave all
    four corners strictly on one side.  Touching corners count, so the test errs
    toward "meets".
    """
    overlap = f"greatest({e}.x1, {e}.x2) >= x0 AND least({e}.x1, {e}.x2) <= x1 AND greatest({e}.y1, {e}.y2) >= y0 AND least({e}.y1, {e}.y2) <= y1"
    sides = ", ".join(f"sign({_cross(e, x, y)})" for x in ("x0", "x1") for y in ("y0", "y1"))
    return f"({overlap} AND abs(aggregate(array({sides}), 0D, (sum, s) -> sum + s)) < 4)"


def _right_of_cell(e: str) -> str:
    """Whether an edge that does not touch the cell lies to its right at some of its heights."""
    level = f"greatest({e}.y1, {e}.y2) >= y0 AND least({e}.y1, {e}.y2) <= y1"
    beyond = f"least({e}.x1, {e}.x2) > x1 OR greatest({e}.x1, {e}.x2) >= x0 AND ({_cross(e, 'x0', 'y0')} > 0) = ({e}.y2 > {e}.y1)"
    return f"({level} AND ({beyond}) AND NOT {_touches_cell(e)})"


def _turns(rings: str) -> str:
    """Heights at which the number of edges right of a cell turns from even to odd or back.

    A ray toward +x from the cell meets every edge wholly to its right whose heights
    hold the ray's.  Where two such edges share a vertex, one takes over from the
    other, so only vertices between such an edge and another kind of edge count.
    Those below the cell are summed up as one turn at minus infinity.
    """
    marks = f"transform({rings}, ring -> transform(ring, e -> named_struct('y', e.y2, 'right', {_right_of_cell('e')})))"
    following = "concat(slice(ring, 2, size(ring) - 1), slice(ring, 1, 1))"
    changes = f"flatten(transform({marks}, ring -> zip_with(ring, {following}, (a, b) -> if(a.right != b.right, a.y, NULL))))"
    below = "if(size(filter(heights, t -> t <= y0)) % 2 = 1, array(double('-Infinity')), array())"
    return f"flatten(transform(array({changes}), heights -> concat({below}, filter(heights, t -> t > y0 AND t <= y1))))"


def region_geometries(shapes: DataFrame, cell_size: float | None = None) -> RegionIndex:
    """Current regions with their polygons as edge arrays, and their grid cells.

    Regions are named by feature name; the current features of one name are
    merged.  Without a ``cell_size`` one is chosen from the data.

    Each cell of a polygon's bounding box is classified once, on this small
    side of the join: a cell no edge touches lies wholly inside or wholly
    outside the polygon (decided at its centre), so outside cells are
    dropped and points in inside cells match without any edge test; only
    cells an edge touches keep the full test.
    """
    current = current_features(shapes).select(
        F.col("name").alias("region"), polygons_from_geojson(F.col("geometry")).alias("polygons")
    )
    regions = current.groupBy("region").agg(F.flatten(F.collect_list("polygons")).alias("polygons"))
    stats = _index_stats(regions)
    size = cell_size if cell_size else _cell_size_for(stats)
    levels = _level_count(stats.max_extent, size)
    cells_bound = stats.n_polygons * (min(MAX_CELLS_ACROSS, math.floor(stats.max_extent / size)) + 2) ** 2
    # An edge is kept by the cells that it meets.
    edges_bound = stats.total_length / size + 3 * stats.n_vertices
    small = cells_bound <= BROADCAST_MAX_CELLS and edges_bound <= BROADCAST_MAX_EDGES

    # All polygons of a region share its level, so a point meets the region on one level only.
    extent = F.expr(f"array_max(transform(polygons, p -> {_EXTENT}))")
    level = F.when(extent <= size * MAX_CELLS_ACROSS, 0).otherwise(F.ceil(F.log2(extent / (size * MAX_CELLS_ACROSS)) / 2))
    level = F.coalesce(F.least(level, F.lit(levels - 1)), F.lit(0)).cast("int")
    width = F.lit(size) * F.pow(F.lit(4.0), F.col("level"))

    across, up = (f"sequence(floor({_span('array_min', axis)} / width), floor({_span('array_max', axis)} / width))" for axis in (0, 1))
    covered = f"flatten(transform({across}, cx -> transform({up}, cy -> named_struct('cx', cx, 'cy', cy))))"

    geoms = regions.select(
        "region",
        "polygons",
        F.expr(f"transform(polygons, p -> {_POLYGON_EDGES})").alias("parts"),
    )
    part_cells_rows = regions.select("region", level.alias("level"), F.explode("polygons").alias("p")).withColumn("width", width).select(
        "region", "level", F.expr(f"transform(p, ring -> {_ring_edges('ring')})").alias("rings"), F.inline(F.expr(covered))
    ).withColumns({"edges": F.flatten("rings"), "x0": F.col("cx") * width, "y0": F.col("cy") * width})
    part_cells_rows = part_cells_rows.withColumns({"x1": F.col("x0") + width, "y1": F.col("y0") + width})
    centre = _crosses_right("e", "(x0 + x1) / 2", "(y0 + y1) / 2")
    state = F.expr(f"CASE WHEN exists(edges, e -> {_touches_cell('e')}) THEN 1 WHEN size(filter(edges, e -> {centre})) % 2 = 1 THEN 2 ELSE 0 END")
    needed = F.expr(f"named_struct('edges', filter(edges, e -> {_touches_cell('e')}), 'turns', {_turns('rings')})")
    cells = (
        part_cells_rows.withColumn("_state", state)
        .select("region", "level", "cx", "cy", "_state", F.when(F.col("_state") == 1, needed).alias("_needed"))
        .groupBy("region", "level", "cx", "cy")
        .agg(F.max("_state").alias("_state"), F.collect_list("_needed").alias("_parts"))
        .where(F.col("_state") > 0)
        .select(
            "region",
            "level",
            "cx",
            "cy",
            (F.col("_state") == 2).alias("interior"),
            F.when(F.col("_state") == 1, F.col("_parts")).alias("parts"),
        )
    )
    return RegionIndex(geoms, cells, size, small, levels)


def strictly_inside(x: str, y: str) -> Column:
    """True when some polygon, given by its edges and turns in the cell (``parts``), holds (x, y) strictly."""
    x, y = f"`{x}`", f"`{y}`"
    crossed = f"size(filter(part.edges, e -> {_crosses_right('e', x, y)})) + size(filter(part.turns, t -> t <= {y}))"
    return F.expr(f"exists(parts, part -> ({crossed}) % 2 = 1 AND NOT exists(part.edges, e -> {_on_edge('e', x, y)}))")


def _located(points: DataFrame, regions: RegionIndex, x: str, y: str) -> DataFrame:
    """Points with a position, each with its grid cell on every level in use."""
    placed = points.where(F.col(x).isNotNull() & F.col(y).isNotNull())
    levels = F.lit(0) if regions.levels == 1 else F.explode(F.sequence(F.lit(0), F.lit(regions.levels - 1)))
    width = F.lit(regions.cell_size) * F.pow(F.lit(4.0), F.col("_level"))
    return placed.withColumn("_level", levels).withColumns({"_cx": F.floor(F.col(x) / width), "_cy": F.floor(F.col(y) / width)})


def _cells(regions: RegionIndex) -> DataFrame:
    cells = regions.cells.withColumnsRenamed({"level": "_level", "cx": "_cx", "cy": "_cy"})
    return F.broadcast(cells) if regions.broadcast else cells


def points_in_regions(
    points: DataFrame,
    regions: RegionIndex,
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Pair every point with every region that strictly contains it.

    Points with a NULL coordinate match nothing.  Each input row yields one
    output row per containing region, carrying all of the point's columns
    plus ``region``.
    """
    matched = _located(points, regions, x, y).join(_cells(regions), ["_level", "_cx", "_cy"], "inner")
    # Interior cells decide the match alone; the edge test runs only in cells an edge touches.
    inside = F.col("interior") | strictly_inside(x, y)
    return matched.where(inside).drop("_level", "_cx", "_cy", "parts", "interior")


def count_containing(
    points: DataFrame,
    regions: RegionIndex,
    keys: list[str],
    x: str = "longitude",
    y: str = "latitude",
) -> DataFrame:
    """Every located point with ``n_regions``, the number of regions strictly containing it.

    Points keep their rows even when no region is near (left joins), and the
    count is one grouping by ``keys`` (which must identify a point), so the
    point side is shuffled once.
    """
    matched = _located(points, regions, x, y).join(_cells(regions), ["_level", "_cx", "_cy"], "left")
    inside = F.col("region").isNotNull() & (F.col("interior") | strictly_inside(x, y))
    return matched.groupBy(*keys).agg(F.count_if(inside).cast("int").alias("n_regions"))


def _edge_distance(x: str, y: str) -> Column:
    """Distance from (x, y) to the closest point on any edge of ``parts``."""
    x, y, dx, dy = f"`{x}`", f"`{y}`", "(e.x2 - e.x1)", "(e.y2 - e.y1)"
    along = f"coalesce(try_divide(({x} - e.x1) * {dx} + ({y} - e.y1) * {dy}, {dx} * {dx} + {dy} * {dy}), 0D)"
    apart = f"named_struct('x', {x} - e.x1 - t * {dx}, 'y', {y} - e.y1 - t * {dy})"
    squares = f"transform(flatten(parts), e -> transform(array(greatest(0D, least(1D, {along}))), t -> {apart})[0])"
    return F.expr(f"sqrt(array_min(transform({squares}, d -> d.x * d.x + d.y * d.y)))")


#: Bounding boxes sent to all tasks at once; more are searched in parts.
MAX_BOXES = 500_000


def _box_bounds(x: np.ndarray, y: np.ndarray, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Squared distance from points (rows) to boxes (columns), and to the closest edge at most.

    An outline touches all four sides of its box, so some edge is no farther than
    the far end of the near side.
    """
    apart = []
    for at, low, high in ((x[:, None], boxes[:, 0], boxes[:, 2]), (y[:, None], boxes[:, 1], boxes[:, 3])):
        to_low, to_high = np.abs(at - low), np.abs(at - high)
        apart.append((np.maximum(0, np.maximum(low - at, at - high)), np.minimum(to_low, to_high), np.maximum(to_low, to_high)))
    (dx, near_x, far_x), (dy, near_y, far_y) = apart
    return dx**2 + dy**2, np.minimum(near_x**2 + far_y**2, far_x**2 + near_y**2)


class BoxTree:
    """Bounding boxes in groups of neighbours, each with a box of its own."""

    def __init__(self, boxes: np.ndarray):
        size = max(1, math.isqrt(len(boxes)))
        strip = size * max(1, math.isqrt(size))
        by_x = np.argsort(boxes[:, 0] + boxes[:, 2], kind="stable")
        middle = boxes[:, 1] + boxes[:, 3]
        in_order = np.concatenate([part[np.argsort(middle[part], kind="stable")] for part in np.split(by_x, range(strip, len(by_x), strip))])
        self.groups = np.split(in_order, range(size, len(in_order), size))
        self.boxes = boxes
        self.around = np.array([[*boxes[g, :2].min(axis=0), *boxes[g, 2:].max(axis=0)] for g in self.groups])

    def closest(self, x: np.ndarray, y: np.ndarray, tie: float) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a point and a box that could hold the closest edge, or one up to ``tie`` farther."""
        least, most = _box_bounds(x, y, self.around)
        limit = (np.sqrt(most.min(axis=1)) * (1 + 1e-12) + tie) ** 2
        found = []
        for group, to_group in zip(self.groups, least.T):
            rows = np.flatnonzero(to_group <= limit)
            if len(rows):
                to_box, within = _box_bounds(x[rows], y[rows], self.boxes[group])
                limit[rows] = np.minimum(limit[rows], (np.sqrt(within.min(axis=1)) * (1 + 1e-12) + tie) ** 2)
                row, box = np.nonzero(to_box <= limit[rows][:, None])
                found.append((rows[row], group[box], to_box[row, box]))
        point, box, distance = map(np.concatenate, zip(*found))
        kept = distance <= limit[point]
        return point[kept], box[kept]

    def overlapping(self, boxes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of the given boxes and one of the tree's that share an area."""

        def meet(one: np.ndarray, other: np.ndarray) -> np.ndarray:
            low, high = np.maximum(one[:, None, :2], other[None, :, :2]), np.minimum(one[:, None, 2:], other[None, :, 2:])
            return (low < high).all(axis=2)

        found = []
        for group, to_group in zip(self.groups, meet(boxes, self.around).T):
            rows = np.flatnonzero(to_group)
            row, box = np.nonzero(meet(boxes[rows], self.boxes[group]))
            found.append((rows[row], group[box]))
        own, other = map(np.concatenate, zip(*found))
        return own, other


def nearest_region(
    points: DataFrame,
    regions: RegionIndex,
    keys: list[str],
    x: str = "longitude",
    y: str = "latitude",
    tie: float = 1e-9,
    max_boxes: int = MAX_BOXES,
) -> DataFrame:
    """``keys, region, distance``: the region whose edge is closest to each point.

    For points outside every region, with finite coordinates; ``keys`` must
    identify a point.  Regions within ``tie`` of the smallest distance tie, and
    the smallest name wins.

    Points stay where they are: each task looks up which bounding boxes could
    hold the closest edge, and only those regions are measured, edge by edge.
    """
    vertices = F.flatten("parts")
    sides = [bound(vertices.getField(c)) for bound in (F.array_min, F.array_max) for c in ("x1", "y1")]
    boxes = regions.shapes.where(F.size(vertices) > 0).select("region", F.array(*sides).alias("box"))
    parts = max(1, -(-boxes.count() // max_boxes))
    located = points.select(*dict.fromkeys([*keys, x, y]))
    shape = T.StructType([*located.schema, T.StructField("region", T.StringType())])

    def candidates(part: int) -> DataFrame | None:
        rows = boxes.where(F.pmod(F.xxhash64("region"), F.lit(parts)) == part).collect()
        if not rows:
            return None
        tree = located.sparkSession.sparkContext.broadcast((BoxTree(np.array([r["box"] for r in rows])), pa.array([r["region"] for r in rows])))

        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            search, names = tree.value
            for batch in batches:
                at = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.float64) for c in (x, y))
                if batch.num_rows:
                    point, box = search.closest(*at, tie)
                    yield pa.record_batch([*batch.take(pa.array(point)).columns, names.take(pa.array(box))], names=shape.names)

        return located.mapInArrow(look_up, shape)

    found = [c for c in map(candidates, range(parts)) if c is not None]
    if not found:
        return points.select(*keys, F.lit(None).cast("string").alias("region"), F.lit(None).cast("double").alias("distance")).where(F.lit(False))
    shapes = regions.shapes.select("region", "parts")
    near = reduce(DataFrame.unionAll, found).join(F.broadcast(shapes) if regions.broadcast else shapes, "region")
    distance = _edge_distance(x, y)
    measured = near.select(*keys, F.struct("region", distance.alias("d")).alias("_r"))
    grouped = measured.groupBy(*keys).agg(F.min("_r.d").alias("distance"), F.collect_list("_r").alias("_all"))
    tied = F.filter("_all", lambda r: r["d"] <= F.col("distance") + tie)
    return grouped.select(*keys, F.array_min(F.transform(tied, lambda r: r["region"])).alias("region"), "distance")
