"""Generic readers on small files the tests write."""

import gzip
import os
import tempfile

from rentlens.operators.cleaning import rename_columns
from rentlens.sources.files import (
    read_inferred_csv,
    read_json_lines,
    read_multiline_csv,
    read_points,
    read_string_csv,
)


def _write(path, text, encoding="utf-8"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding=encoding) as fh:
        fh.write(text)


def test_multiline_csv_keeps_quotes_and_newlines(spark):
    root = tempfile.mkdtemp(prefix="mcsv-")
    _write(f"{root}/a.csv", 'id,text,n\n1,"one ""quoted""\nline two ",5\n2,plain,\n')
    rows = read_multiline_csv(spark, root, schema=None).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 'one "quoted"\nline two ', 5), (2, "plain", None)]


def test_string_and_inferred_csv(spark):
    root = tempfile.mkdtemp(prefix="scsv-")
    _write(f"{root}/s.csv", ",Bachelor,,Total\nArea A,\"1,204\",a ,**\n")
    df = read_string_csv(spark, root)
    assert df.columns == ["_c0", "Bachelor", "_c2", "Total"]
    assert tuple(df.collect()[0]) == ("Area A", "1,204", "a ", "**")
    root2 = tempfile.mkdtemp(prefix="icsv-")
    _write(f"{root2}/x.csv", "﻿region,n\nR1,3\n")
    inferred = read_inferred_csv(spark, root2)
    assert inferred.columns == ["region", "n"] and tuple(inferred.collect()[0]) == ("R1", 3)


def test_json_lines_gzip_with_broken_line(spark):
    root = tempfile.mkdtemp(prefix="jsonl-")
    with gzip.open(f"{root}/p.json.gz", "wt") as fh:
        fh.write('{"id": 1, "d": "2024-01-02"}\n{"id": 1,\n{"id": 3}\n')
    df = read_json_lines(spark, root, schema=spark.createDataFrame([], "id bigint, d date").schema)
    rows = sorted((tuple(r) for r in df.collect()), key=str)
    assert (None, None, '{"id": 1,') in rows and len(rows) == 3


def test_points_read_latitude_first(spark):
    root = tempfile.mkdtemp(prefix="pts-")
    _write(f"{root}/p.csv", "lat,lon\n-45.5,-170.25\n")
    assert tuple(read_points(spark, root).select("longitude", "latitude").collect()[0]) == (-170.25, -45.5)


def test_columns_are_renamed(spark):
    df = spark.createDataFrame([("q1", "Entire home/apt", 100)], "s string, room string, price int")
    assert rename_columns(df, {"s": "snapshot"}).columns == ["snapshot", "room", "price"]


def test_trimmed_exports_count_blank_records(spark):
    from rentlens.plans.ingest import trim_survey_exports

    root = tempfile.mkdtemp(prefix="trim-")
    # Made-up export records for the test.
    header = "Area,Bachelor,r1,One,r2,Two,r3,Three,r4,Total,r5,blank"
    data = "Área Nord,\"1,204\",a ,**,,2,b ,3,c ,4,d ,"
    notes = ["Notes", "", "n2", "n3", "n4", "n5", "n6", "n7", "n8"]  # nine records, one of them blank
    files = {
        "eleven.csv": ["t1", "t2"] + notes,  # nothing survives
        "twelve.csv": ["t1", "t2", header] + notes,  # only the header survives
        "full.csv": ["t1", "t2", header, data, data] + notes,
    }
    for name, records in files.items():
        with open(os.path.join(root, name), "w", encoding="latin-1") as fh:
            fh.write("\n".join(records) + "\n")
    rows = trim_survey_exports(spark, root).orderBy("release", "line_no").collect()
    assert [(r["release"], r["line_no"]) for r in rows] == [("full.csv", 1), ("full.csv", 2)]
    first = rows[0]
    assert (first["area"], first["bachelor"], first["bachelor_rel"], first["one_bedroom"], first["one_bedroom_rel"]) == (
        "Área Nord",
        "1,204",
        "a ",
        "**",
        None,
    )
