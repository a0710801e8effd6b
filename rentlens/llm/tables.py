"""Helpers that the corpus operations share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.sources.storage import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a working table to the session's shared folder and read it back.

    This cuts the lineage with files that every executor reaches, so a lost
    executor costs no recomputation.  Joins on the result shuffle it anew,
    which lets adaptive execution split a key that holds many rows.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def slices_by_size(sizes, limit: int):
    """Split positions 0..len(sizes) into runs whose sizes add up to about ``limit``."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)
