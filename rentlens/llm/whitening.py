"""Whiten embeddings: turn them so that their main directions are uncorrelated and equally wide.

Entries are first rounded down to steps of 1/64, so that counts, sums and
products of vectors are integers and every statistic is exact.  The principal
components come from the scatter matrix of the distinct vectors
(``exact_spectrum``); copies of a vector therefore carry no extra weight.

Rows whose vector is NULL, or holds NULL or non-finite entries, are left out.
So are vectors of another length than most distinct ones have.  Rows that share
an id, or have none, are rows of their own.  Directions without any spread cannot
be whitened and are not returned, so a table whose vectors are all equal, or an
empty one, gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from rentlens.llm.exact_spectrum import principal_components
from rentlens.llm.tables import stored

STEPS = 64
COMPONENTS = 16
_LONG = (1 << 63) - 1


def in_steps(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``steps``, the vector in whole steps, of all rows with a usable vector."""
    finite = F.forall(vector_col, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    steps = F.transform(vector_col, lambda e: F.floor(e.cast("double") * STEPS))
    return vectors.where(F.col(vector_col).isNotNull() & finite).select(F.col(id_col).alias("id"), steps.alias("steps"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(block: np.ndarray) -> np.ndarray:
    """Exact sums of products of the columns, as Python integers."""
    largest = max(1, int(np.abs(block.astype(np.float64)).max()))
    rows = (1 << 53) // largest**2  # so many rows add up without rounding in floating point
    if not rows:
        wide = block.astype(object)
        return wide.T @ wide
    parts = (block[i : i + rows].astype(np.float64) for i in range(0, len(block), rows))
    return sum((part.T @ part).astype(np.int64).astype(object) for part in parts)


def scatter(distinct: DataFrame, length: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Count ``n``, sums ``s`` and ``n * products - s * s`` of a table of vectors (``steps``)."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if batch.num_rows:
                # A column of ones makes the count and the sums part of the products.
                block = _matrix(batch.column(0))
                total += _products(np.column_stack([np.ones(len(block), np.int64), block]))
        if isinstance(total, np.ndarray):
            rows = [" ".join(map(str, row)) for row in total]
            yield pa.record_batch([pa.array(range(len(rows)), pa.int32()), pa.array(rows)], names=["line", "sums"])

    def merge(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.array([int(v) for v in row.split()], dtype=object) for row in frame["sums"])
        return pd.DataFrame({"line": frame["line"].iloc[:1], "sums": " ".join(map(str, total))})

    lines = distinct.select("steps").mapInArrow(add_up, "line int, sums string").groupBy("line").applyInPandas(merge, "line int, sums string")
    moments = np.zeros((length + 1, length + 1), dtype=object)
    for line, sums in lines.collect():
        moments[line] = [int(v) for v in sums.split()]
    n, sums = moments[0, 0], moments[0, 1:]
    return n, sums, n * moments[1:, 1:] - np.outer(sums, sums)


class Whitener:
    """Mean, components and widths of a set of vectors; small enough to go along with every task."""

    def __init__(self, n: int, sums: np.ndarray, values: list[Fraction], components: np.ndarray):
        self.n, self.sums = n, sums
        self.turn = components.T / np.sqrt([float(v / n**2) for v in values])

    def deviations(self, block: np.ndarray) -> np.ndarray:
        """``n`` times each vector's distance from the mean, exact."""
        largest = float(np.abs(block.astype(np.float64)).max(initial=0)) * self.n + float(max(map(abs, self.sums)))
        kind = np.int64 if largest * largest * block.shape[1] < _LONG / 2 else object
        return self.n * block.astype(kind) - self.sums.astype(kind)

    def whiten(self, deviations: np.ndarray) -> np.ndarray:
        return (deviations / self.n).astype(np.float64) @ self.turn


def identity_error(distinct: DataFrame, whitener: Whitener) -> float:
    """The largest difference between the covariance of the whitened vectors and the identity."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = whitener.whiten(whitener.deviations(_matrix(batch.column(0))))
            row, column = np.indices((white.shape[1],) * 2).reshape(2, -1)
            yield pa.record_batch([pa.array(row), pa.array(column), pa.array((white.T @ white).ravel())], names=["i", "j", "part"])

    sums = distinct.select("steps").mapInArrow(add_up, "i long, j long, part double").groupBy("i", "j").agg(F.sum("part").alias("sum"))
    off = F.abs(F.col("sum") / whitener.n - F.when(F.col("i") == F.col("j"), 1.0).otherwise(0.0))
    return sums.agg(F.max(off)).first()[0]


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, the widest component first.

    Columns: the id; ``component`` (from 1); ``n``, the number of distinct vectors;
    ``deviation``, the sum of squares of ``n`` times the distance from the mean (NULL
    if a long cannot hold it); ``whitened``, the vector's place along the component;
    ``explained``, the component's share of the variance; and ``identity_error``.
    """
    rows = in_steps(vectors, id_col, vector_col)
    shape = StructType(
        [StructField(id_col, rows.schema["id"].dataType), StructField("component", IntegerType()), StructField("n", LongType()),
         StructField("deviation", LongType()), *(StructField(c, DoubleType()) for c in ("whitened", "explained", "identity_error"))]
    )
    distinct = stored(rows.select("steps").distinct(), "distinct-vectors")
    lengths = distinct.where(F.size("steps") > 0).groupBy(F.size("steps").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], shape)
    alike = F.size("steps") == usual["length"]
    n, sums, spread = scatter(distinct.where(alike), usual["length"])
    values, directions = principal_components(vectors.sparkSession, spread, components)
    if not values:
        return vectors.sparkSession.createDataFrame([], shape)
    whitener = Whitener(n, sums, values, directions)
    error = identity_error(distinct.where(alike), whitener)
    shares = [float(v / int(np.trace(spread))) for v in values]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviations = whitener.deviations(_matrix(batch.column(1)))
            squares = [v if v <= _LONG else None for v in (deviations * deviations).sum(axis=1).tolist()]
            each, count = np.repeat(np.arange(len(squares)), len(shares)), len(squares)
            columns = [
                batch.column(0).take(pa.array(each)),
                pa.array(np.tile(np.arange(1, len(shares) + 1, dtype=np.int32), count)),
                pa.array(np.full(len(each), n, np.int64)),
                pa.array(squares, pa.int64()).take(pa.array(each)),
                pa.array(whitener.whiten(deviations).ravel()),
                pa.array(np.tile(shares, count)),
                pa.array(np.full(len(each), error)),
            ]
            yield pa.record_batch(columns, names=shape.names)

    return rows.where(alike).mapInArrow(place, shape)
