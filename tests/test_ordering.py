"""File positions survive tiny splits; labels are carried down within a file only."""

import os
import tempfile

from pyspark.sql import functions as F

from rentlens.operators.ordering import carry_down
from rentlens.plans.reports import price_history_rows
from rentlens.sources.files import read_positional_csv


def test_positions_survive_tiny_splits(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    os.makedirs(os.path.join(root, "a-b"))
    expected = {}
    for name, n in [("a-b/board-Mar2022.csv", 3000), ("board-Apr2022.csv", 1700)]:
        with open(os.path.join(root, name), "w") as fh:
            for i in range(1, n + 1):
                fh.write(f"{name},{i},,,,,,,,,x\n")
        expected[name] = n
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        scan = spark.read.option("recursiveFileLookup", True).text(root)
        assert scan.rdd.getNumPartitions() > 10
        lines = read_positional_csv(spark, root)
        rows = lines.select("source_file", "line_no", "c0", F.col("c1").cast("int").alias("c1")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert len(rows) == sum(expected.values())
    assert all(r["source_file"] == r["c0"] and r["line_no"] == r["c1"] for r in rows)


def test_labels_carry_across_blocks_within_a_file(spark):
    df = spark.createDataFrame(
        [("f1", 1, "A"), ("f1", 2, None), ("f1", 3, "B"), ("f1", 4, None), ("f2", 1, None), ("f2", 2, "C")],
        "f string, n int, label string",
    )
    got = sorted(tuple(r) for r in carry_down(df, "label", "f", "n", block=2).select("f", "n", "label").collect())
    assert got == [("f1", 1, "A"), ("f1", 2, "A"), ("f1", 3, "B"), ("f1", 4, "B"), ("f2", 1, None), ("f2", 2, "C")]


def test_titles_are_never_carried_as_labels(spark):
    cells = ["c%d" % i for i in range(11)]
    rows = [
        ("m/board-Sept2021.csv", 1, "TABLE 1") + (None,) * 10,
        ("m/board-Sept2021.csv", 2, "Property", "Area") + (None,) * 9,
        ("m/board-Sept2021.csv", 3, "Townhouse", "Metro", "$ 990 , 100", "1,204.5") + ("3 %",) * 7,
        ("m/board-Sept2021.csv", 4, "", "East", "$ 1,234,500", "321.4") + ("-0.8 %",) * 7,
        ("m/board-Oct2021.csv", 1, None, "West", "$ 5", "1") + ("47 .",) * 6 + (None,),
        ("m/board-Oct2021.csv", 2, None, "West", "$ 5", "1") + ("47 .",) * 7,
    ]
    lines = spark.createDataFrame(rows, "source_file string, line_no int, " + ", ".join(f"{c} string" for c in cells))
    got = [tuple(r) for r in price_history_rows(lines).orderBy("time", "area").collect()]
    import datetime

    assert got == [
        ("Townhouse", "East", 1234500, 321.4) + (-0.008,) * 7 + (datetime.date(2021, 9, 1),),
        ("Townhouse", "Metro", 990100, None) + (0.03,) * 7 + (datetime.date(2021, 9, 1),),
        (None, "West", 5, 1.0) + (0.47,) * 7 + (datetime.date(2021, 10, 1),),
    ]


def test_carry_down_across_blocks_and_files(spark):
    import random

    from rentlens.operators.ordering import carry_down

    rng = random.Random(11)
    rows = []
    for f in ("a", "b"):
        for n in range(1, 301):
            rows.append((f, n, rng.choice([None, None, None, f"{f}{n}"])))
    df = spark.createDataFrame(rows, "f string, n int, label string")
    got = {(r["f"], r["n"]): r["label"] for r in carry_down(df, "label", "f", "n", block=7).collect()}
    expected, last = {}, {}
    for f, n, label in rows:
        if label is not None:
            last[f] = label
        expected[(f, n)] = last.get(f)
    assert got == expected
