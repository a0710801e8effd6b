"""Bloom filters over columns of 64-bit hashes, built by the tasks that hold the rows.

A filter has ``BITS_PER_ROW`` bits for each row, up to ``MAX_FILTER_BYTES``, so
it is safe to send to every executor.  Beyond that size it reports more values
that are not in it; callers use it only to decide which rows to shuffle, so
their results stay the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BITS_PER_ROW = 16
MAX_FILTER_BYTES = 32 << 20
_PIECE_BYTES = 1 << 16


def _bit_positions(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two filter bits of each hash; ``bits`` is a power of two."""
    h = hashes.view(np.uint64)
    mask = np.uint64(bits - 1)
    return h & mask, (h * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)) & mask


def _add(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> None:
    for pos in _bit_positions(hashes, bits):
        np.bitwise_or.at(bitmap, pos >> np.uint64(3), np.left_shift(1, pos & np.uint64(7)).astype(np.uint8))


def _has(bitmap: np.ndarray, hashes: np.ndarray, bits: int) -> np.ndarray:
    found = np.ones(len(hashes), dtype=bool)
    for pos in _bit_positions(hashes, bits):
        found &= (bitmap[pos >> np.uint64(3)] >> (pos & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
    return found


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the filter; never wrongly no."""
    return _has(bitmap, hashes, len(bitmap) * 8)


def build_filter(hashes: DataFrame, rows: int, repeated: bool = False, max_bytes: int = MAX_FILTER_BYTES) -> np.ndarray:
    """Bloom filter of the values in a column of longs, or of those that occur at least twice.

    Each task sends only the pieces of its filters that have bits set, and the
    pieces are merged in separate groups.  The merged filter, at most
    ``max_bytes`` long, comes back to the caller.
    """
    size = 1024
    while size * 8 < rows * BITS_PER_ROW and size * 2 <= max_bytes:
        size *= 2
    piece = min(size, _PIECE_BYTES)
    name = hashes.columns[0]

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again = np.zeros(size, np.uint8), np.zeros(size, np.uint8)
        for frame in frames:
            values, counts = np.unique(frame[name].to_numpy(np.int64), return_counts=True)
            _add(again, values[(counts > 1) | _has(seen, values, size * 8)], size * 8)
            _add(seen, values, size * 8)
        for i in range(0, size, piece):
            if seen[i : i + piece].any():
                yield pd.DataFrame(
                    {"piece": [i // piece], "seen": [seen[i : i + piece].tobytes()], "again": [again[i : i + piece].tobytes()]}
                )

    def merge(key: tuple, frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, again = np.zeros(piece, np.uint8), np.zeros(piece, np.uint8)
        for frame in frames:
            for s, a in zip(frame["seen"], frame["again"]):
                s = np.frombuffer(s, np.uint8)
                again |= np.frombuffer(a, np.uint8) | (seen & s)
                seen |= s
        yield pd.DataFrame({"piece": [key[0]], "bits": [(again if repeated else seen).tobytes()]})

    pieces = (
        hashes.mapInPandas(fill, "piece int, seen binary, again binary")
        .groupBy("piece")
        .applyInPandas(merge, "piece int, bits binary")
    )
    merged = np.zeros(size, np.uint8)
    for row in pieces.toLocalIterator():
        merged[row["piece"] * piece : (row["piece"] + 1) * piece] = np.frombuffer(row["bits"], np.uint8)
    return merged


def tester(spark: SparkSession, bitmap: np.ndarray):
    """A column function that tells whether a hash may be in the filter; never wrongly no."""
    shared = spark.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def maybe_in(hashes: pd.Series) -> pd.Series:
        return pd.Series(may_hold(shared.value, hashes.to_numpy(np.int64)))

    return maybe_in
