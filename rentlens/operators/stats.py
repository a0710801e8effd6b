"""Aggregates: grouped means, correlation matrices, percentiles, shape checks."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_SCORES = (
    "review_scores_rating",
    "review_scores_accuracy",
    "review_scores_cleanliness",
    "review_scores_checkin",
    "review_scores_communication",
    "review_scores_location",
    "review_scores_value",
)


def grouped_means(df: DataFrame, keys: Sequence[str], measures: Mapping[str, Column | str]) -> DataFrame:
    """Unweighted mean of each measure per group, skipping NULLs."""
    return df.groupBy(*keys).agg(*[F.avg(m).alias(name) for name, m in measures.items()])


def mean_or_zero(value: Column) -> Column:
    """Mean that reports 0.0 for a group with no values, as the price lines do."""
    return F.coalesce(F.avg(value), F.lit(0.0))


@dataclass
class PairSums:
    """For every ordered pair of columns, statistics over the rows where both are present.

    ``mean``, ``square`` (squared distances from the mean), ``low`` and ``high`` are
    those of the pair's first column; ``product`` belongs to both.
    """

    n: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    product: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> PairSums:
        """Statistics of a block of rows; NaN is a missing value."""
        present = ~np.isnan(values)
        there = present.astype(np.float64)
        # Distances from a value of the column itself keep small differences exact.
        base = np.array([column[ok][0] if ok.any() else 0.0 for column, ok in zip(values.T, present.T)])[:, None]
        moved = np.where(present, values - base.T, 0.0)
        n, sums = there.T @ there, moved.T @ there
        mean = sums / np.maximum(n, 1)
        ends = [
            np.array([pick(np.where(present & ok[:, None], values, missing), axis=0) for ok in present.T]).T
            for pick, missing in ((np.min, np.inf), (np.max, -np.inf))
        ]
        return cls(n, mean + base, (moved**2).T @ there - sums * mean, moved.T @ moved - mean * sums.T, *ends)

    def __add__(self, other: PairSums) -> PairSums:
        n = self.n + other.n
        apart = np.where(self.n * other.n > 0, other.mean - self.mean, 0.0)
        weight = self.n * other.n / np.maximum(n, 1)
        mean = np.where(self.n > 0, self.mean, other.mean) + apart * other.n / np.maximum(n, 1)
        square = self.square + other.square + apart**2 * weight
        product = self.product + other.product + apart * apart.T * weight
        return PairSums(n, mean, square, product, np.minimum(self.low, other.low), np.maximum(self.high, other.high))

    def correlations(self) -> np.ndarray:
        """Pearson correlations; NaN where either column is constant or fewer than two rows remain."""
        varied = (self.low < self.high) & (self.low < self.high).T
        size = np.sqrt(np.where(varied, self.square * self.square.T, 1.0))
        found = np.where(varied & (size > 0), self.product / np.where(size > 0, size, 1.0), np.nan)
        np.fill_diagonal(found, np.where(np.diag(varied), 1.0, np.nan))
        return found


def correlation_matrix(df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()) -> DataFrame:
    """Pearson correlation of every ordered column pair, as ``(x, y, corr)`` rows.

    Each pair uses the rows where both values are present; NaN counts as missing.
    ``corr`` is NULL when fewer than two such rows exist or either column is
    constant over them.  One pass sums up the products of all pairs as matrices, so
    many columns cost little more than a few.  Without ``keys`` a table without
    rows gives NULL for every pair.
    """
    columns, keys = list(columns), list(keys)
    rows = df.select(*keys, *[F.col(c).cast("double").alias(f"_v{i}") for i, c in enumerate(columns)])
    key_fields = [rows.schema[k] for k in keys]
    partial = T.StructType([*key_fields, T.StructField("sums", T.BinaryType())])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, PairSums] = {}
        named: dict[tuple, pa.RecordBatch] = {}
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.float64) for c in batch.columns[len(keys) :]])
            owner = batch.select(range(len(keys))).to_pylist() if keys else [{}] * len(values)
            groups: dict[tuple, list[int]] = {}
            for i, key in enumerate(owner):
                groups.setdefault(tuple(key.values()), []).append(i)
            for key, members in groups.items():
                part = PairSums.of(values[members])
                totals[key] = totals[key] + part if key in totals else part
                named.setdefault(key, batch.slice(members[0], 1))
        for key, total in totals.items():
            yield pa.record_batch([*named[key].columns[: len(keys)], pa.array([pickle.dumps(total)])], names=partial.names)

    cells = T.StructType([*key_fields, *(T.StructField(c, T.StringType()) for c in ("x", "y")), T.StructField("corr", T.DoubleType())])

    def combine(frame: pd.DataFrame) -> pd.DataFrame:
        found = reduce(add, map(pickle.loads, frame["sums"])).correlations()
        x, y = np.indices(found.shape).reshape(2, -1)
        pairs = pd.DataFrame({"x": np.array(columns)[x], "y": np.array(columns)[y], "corr": found.ravel()})
        for k in keys:
            pairs[k] = frame[k].iloc[0]
        return pairs[cells.names]

    found = rows.mapInArrow(add_up, partial).groupBy(*keys).applyInPandas(combine, cells)
    if keys:
        return found
    pairs = df.sparkSession.createDataFrame([(x, y) for x in columns for y in columns], "x string, y string")
    return pairs.join(found, ["x", "y"], "left")


def nearest_rank(column: str, p: float) -> Column:
    """Nearest-rank percentile: the value at position ceil(p * n) in ascending order.

    Spark keeps a count per distinct value for this aggregate and merges the
    counts map-side, so a very large group costs memory in its distinct
    values, not in its rows.
    """
    return F.expr(f"percentile_disc({float(p)!r}) WITHIN GROUP (ORDER BY `{column}`)")


def approx_distinct(column: str, lg_k: int = 16) -> Column:
    """Approximate count of distinct values via a mergeable HyperLogLog sketch.

    Relative standard error is about ``1.04 / sqrt(2**lg_k)``; the sketch
    is a fixed-size binary buffer, cheap to merge across tasks.
    """
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(column), lg_k))


def count_while_writing(df: DataFrame) -> tuple[DataFrame, Observation]:
    """The same rows, and an observation that holds their number once they are written."""
    counted = Observation()
    return df.observe(counted, F.count(F.lit(1)).alias("n_rows")), counted


def compare_shapes(written: Observation, n_columns: int, reread: DataFrame) -> dict[str, tuple[int, int]]:
    """Row and column counts of a table as it was written and as it reads back.

    The rows written were counted on their way out, so their source is not read again.
    """
    return {"written": (written.get.get("n_rows", 0), n_columns), "read_back": (reread.count(), len(reread.columns))}
