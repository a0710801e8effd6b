"""Cleaning operators on small hand-made tables."""

import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.cleaning import (
    cast_by_dictionary,
    drop_trailing_null_column,
    fill_nulls_by_type,
    marker_to_value,
    recode_values,
    union_all,
)
from rentlens.operators.listings import clean_listing_rows, clean_listing_schema, scrape_dates
from rentlens.sources.schemas import LISTING_SCHEMA


def test_fill_nulls_by_type(spark):
    df = spark.createDataFrame(
        [(None, None, None, None, None)], "i int, d double, s string, dt date, b boolean"
    )
    assert fill_nulls_by_type(df).collect()[0] == (-1, -1.0, "Null", None, None)


def test_drop_trailing_null_column(spark):
    all_null = spark.createDataFrame([("a", None), ("b", None)], "x string, blank string")
    one_value = spark.createDataFrame([("a", None), ("b", "v")], "x string, blank string")
    empty = spark.createDataFrame([], "x string, blank string")
    assert drop_trailing_null_column(all_null).columns == ["x"]
    assert drop_trailing_null_column(one_value).columns == ["x", "blank"]
    assert drop_trailing_null_column(empty).columns == ["x"]


def test_markers(spark):
    df = spark.createDataFrame([("**",), ("***",), (None,), ("1,204",)], "m string")
    assert [r[0] for r in df.withColumns(marker_to_value(["m"])).collect()] == ["-1", "***", None, "1,204"]


def test_recode_values(spark):
    df = spark.createDataFrame([("Residential / Composite",), ("Townhouse",)], "t string")
    got = recode_values(df, "t", {"Residential / Composite": "Composite"}).collect()
    assert [r[0] for r in got] == ["Composite", "Townhouse"]


def test_union_all(spark):
    schema = T.StructType([T.StructField("a", T.IntegerType())])
    assert union_all(spark, [], schema).collect() == []
    one = spark.createDataFrame([(1,), (2,)], schema)
    assert sorted(r[0] for r in union_all(spark, [one, one], schema).collect()) == [1, 1, 2, 2]


def test_cast_by_dictionary(spark):
    df = spark.createDataFrame(
        [("12", "t", "N/A", 5000000000, "2024-01-02", "x"), ("7", "false", "3", 1, None, "y"), (None, "yes", None, 2, "bad", None)],
        "a string, b string, c string, d bigint, e string, f string",
    )
    dictionary = spark.createDataFrame(
        [("a", "integer"), ("b", "boolean [t=true; f=false]"), ("c", "integer"), ("d", "integer"), ("e", "date"),
         ("f", "percentage"), ("not_a_column", "integer")],
        "field string, type string",
    )
    typed = cast_by_dictionary(df, dictionary)
    assert [f.dataType.simpleString() for f in typed.schema.fields] == ["int", "boolean", "int", "int", "date", "string"]
    assert typed.collect() == [
        (12, True, None, None, datetime.date(2024, 1, 2), "x"),
        (7, False, 3, 1, None, "y"),
        (None, None, None, 2, None, None),
    ]


def _listing_row(**values):
    row = {f.name: None for f in LISTING_SCHEMA.fields}
    row.update(values)
    return tuple(row[f.name] for f in LISTING_SCHEMA.fields)


def test_clean_listing_rows(spark):
    rows = [
        _listing_row(id=1, scrape_id=10, last_scraped=datetime.date(2023, 9, 6), price="$1,250.75", bedrooms=None),
        _listing_row(id=2, scrape_id=10, last_scraped=datetime.date(2023, 9, 6), price=None, bedrooms=2),
    ]
    raw = spark.createDataFrame(rows, LISTING_SCHEMA)
    clean = clean_listing_rows(raw)
    assert len(clean.columns) == 61
    expected = clean_listing_schema(LISTING_SCHEMA)
    assert [(f.name, f.dataType) for f in clean.schema.fields] == [(f.name, f.dataType) for f in expected.fields]
    got = clean.select("id", "price", "bedrooms", "name", "first_review").orderBy("id").collect()
    assert got == [(1, 1250, -1, "Null", None), (2, None, 2, "Null", None)]


def test_scrape_dates_ties_go_to_earliest(spark):
    d1, d2 = datetime.date(2023, 9, 6), datetime.date(2023, 9, 7)
    rows = spark.createDataFrame([(1, d2), (1, d1), (2, d1), (2, d1), (2, d2)], "scrape_id bigint, last_scraped date")
    got = dict((r[0], r[1]) for r in scrape_dates(rows).collect())
    assert got == {1: d1, 2: d1}
