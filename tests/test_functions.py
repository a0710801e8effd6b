"""Parsers of raw text cells, on hand-made edge cases."""

import datetime

from pyspark.sql import functions as F

from rentlens.functions import (
    base_name,
    currency_to_int,
    file_folder,
    grouped_number_to_double,
    lenient_double,
    month_from_file_name,
    parent_folder,
    percent_to_ratio,
    split_aliases,
    survey_year,
)


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_currency_to_int(spark):
    values = ["$1,250.75", "$ 870 , 300", "Null", "3000000000", None, "-1.9", "$149.50", "", "12abc"]
    assert one_column(spark, values, currency_to_int) == [1250, 870300, None, None, None, -1, 149, None, None]


def test_grouped_number_and_lenient_double(spark):
    assert one_column(spark, ["1,204", "**", None, "2.5"], grouped_number_to_double) == [1204.0, None, None, 2.5]
    assert one_column(spark, ["1,204", "321.4", "x"], lenient_double) == [None, 321.4, None]


def test_percent_to_ratio(spark):
    values = ["-0.8 %", "3 %", "47 .", "12.3%", None, "n/a"]
    assert one_column(spark, values, percent_to_ratio) == [-0.008, 0.03, 0.47, 0.123, None, None]


def test_month_from_file_name(spark):
    values = [
        "a-b/report-Sept2021.csv",
        "board-Mar2022.csv",
        "x/y-z/board-dec2020.csv",
        "notes.csv",
        "board-Foo2020.csv",
        None,
    ]
    assert one_column(spark, values, month_from_file_name) == [
        datetime.date(2021, 9, 1),
        datetime.date(2022, 3, 1),
        datetime.date(2020, 12, 1),
        None,
        None,
        None,
    ]


def test_paths_and_years(spark):
    path = "ocr-out/metro-1/board-Mar2022.csv"
    assert one_column(spark, [path], base_name) == ["board-Mar2022.csv"]
    assert one_column(spark, [path], file_folder) == ["ocr-out/metro-1"]
    assert one_column(spark, [path], parent_folder) == ["metro-1"]
    assert one_column(spark, ["m/average_rent_oct-2022.csv", "m/x.csv"], survey_year) == [2022, None]


def test_split_aliases_keeps_spaces_and_empties(spark):
    got = one_column(spark, ["A;B ;A", "", None, "C"], split_aliases)
    assert got == [["A", "B ", "A"], [""], None, ["C"]]
