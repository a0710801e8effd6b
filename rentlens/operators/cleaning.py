"""Column-level cleaning: dropping, renaming, filling, recoding, typing."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Listing columns left out of the clean listing table besides those whose
# name contains "url" or "pic": long free text, and columns that are always
# empty or copy another one.
LISTING_FREE_TEXT = ("description", "neighborhood_overview", "amenities", "host_about")
LISTING_EMPTY_OR_COPIED = (
    "neighbourhood_group_cleansed",
    "bathrooms",
    "calendar_updated",
    "calendar_last_scraped",
)
LINK_MARKERS = ("url", "pic")

# Data-dictionary type words and the Spark types they map to; any other
# word (text, string, json, currency, percentage, ...) maps to string.
DICTIONARY_TYPES = {
    "integer": "int",
    "bigint": "bigint",
    "numeric": "double",
    "date": "date",
    "datetime": "timestamp",
    "boolean": "boolean",
    "boolean [t=true; f=false]": "boolean",
}


def drop_columns_matching(df: DataFrame, substrings: Iterable[str] = LINK_MARKERS) -> DataFrame:
    """Drop every column whose name contains one of the substrings."""
    subs = tuple(substrings)
    return df.drop(*[c for c in df.columns if any(s in c for s in subs)])


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Drop the named columns; names the table lacks are ignored."""
    return df.drop(*names)


def drop_flag_columns(df: DataFrame, suffix: str = "_rel") -> DataFrame:
    """Drop the reliability-letter column that follows each survey measure."""
    return df.drop(*[c for c in df.columns if c.endswith(suffix)])


def drop_trailing_null_column(df: DataFrame) -> DataFrame:
    """Drop the last column when no row holds a value in it.

    An empty table also has an all-NULL last column.  Because the answer
    decides the schema, this runs one small job that reads that column only.
    """
    last = df.columns[-1]
    if df.where(F.col(last).isNotNull()).select(last).isEmpty():
        return df.drop(last)
    return df


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Give positional or source columns their final names."""
    return df.withColumnsRenamed(dict(mapping))


def fill_nulls_by_type(df: DataFrame, number: int = -1, text: str = "Null") -> DataFrame:
    """Fill NULL numbers with ``number`` and NULL strings with ``text``.

    Dates, timestamps and booleans keep their NULLs.
    """
    return df.na.fill(number).na.fill(text)


def marker_to_value(columns: Sequence[str], marker: str = "**", value: str = "-1") -> dict[str, Column]:
    """Expressions that turn cells equal to ``marker`` into ``value``."""
    return {c: F.when(F.col(c) == marker, F.lit(value)).otherwise(F.col(c)) for c in columns}


def recode_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Replace whole values of one column; other values pass through."""
    return df.na.replace(dict(mapping), subset=[column])


def drop_incomplete_rows(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Drop rows with NULL in any required column."""
    return df.na.drop(subset=list(required))


def empty_to_null(c: str) -> Column:
    return F.when(F.col(c) == "", F.lit(None)).otherwise(F.col(c))


def union_all(spark: SparkSession, frames: Iterable[DataFrame], schema: T.StructType) -> DataFrame:
    """Append tables by position, keeping duplicates.

    A typed empty table supplies the column names and is the result when
    there is no input.
    """
    seed = spark.createDataFrame([], schema)
    return reduce(DataFrame.union, frames, seed)


def _boolean_text(c: Column) -> Column:
    return F.when(c.isin("t", "true"), F.lit(True)).when(c.isin("f", "false"), F.lit(False))


def dictionary_cast(column: Column, source_type: T.DataType, type_word: str | None) -> Column:
    """Cast one column to the Spark type its dictionary word maps to.

    Values the new type cannot hold become NULL instead of failing.
    """
    target = DICTIONARY_TYPES.get(type_word, "string") if type_word is not None else None
    if target is None:
        return column
    if target == "boolean":
        if isinstance(source_type, T.BooleanType):
            return column
        return _boolean_text(column.cast("string"))
    return column.try_cast(target)


def cast_by_dictionary(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Type a table from a ``(field, type)`` data dictionary.

    The dictionary is a fixed, small reference table (one row per field of
    the source export), so it is read once to the driver to build a single
    projection.  Columns it does not name keep their type; fields that are
    not columns are ignored; column order is kept.
    """
    words = {r["field"]: r["type"] for r in dictionary.select("field", "type").collect()}
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(
        *[dictionary_cast(F.col(c), types[c], words.get(c)).alias(c) if c in words else F.col(c) for c in df.columns]
    )
