"""Column audits against a plain comparison of all columns; crosswalk repairs by hand."""

import pyarrow.parquet as pq
import pytest

from rentlens.plans.audits import column_audit, crosswalk_repairs, listing_column_audit
from rentlens.sources.schemas import REPORT_CELLS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_agrees_with_plain_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    table = pq.read_table(f"{data_dir}/listing_snapshots.parquet")
    values = [column.to_pylist() for column in table.columns]
    got = {r["column_name"]: r for r in listing_column_audit(spark, data_dir).collect()}
    assert len(got) == len(table.column_names) == 75
    for i, name in enumerate(table.column_names):
        present = [v for v in values[i] if v is not None]
        copies = [
            table.column_names[j] for j in range(i) if table.schema.types[j] == table.schema.types[i] and values[j] == values[i]
        ]
        row = got[name]
        assert (row["position"], row["n_null"], row["n_distinct"]) == (i + 1, len(values[i]) - len(present), len(set(present)))
        assert row["copy_of"] == (copies[0] if copies and present else None)


def test_copies_need_equal_cells_in_every_row(spark):
    nan = float("nan")
    rows = spark.createDataFrame(
        [(1, 1, 2, 0.0, -0.0, None), (2, 2, 1, nan, nan, None), (None, None, None, 1.0, 1.0, None)],
        "a int, b int, swapped int, x double, y double, empty double",
    )
    fields = spark.createDataFrame([("a", "integer"), ("other", "text")], "field string, type string")
    got = {r[0]: tuple(r)[2:] for r in column_audit(rows, fields).collect()}
    assert got == {
        "a": (1, 2, None, "integer"),
        "b": (1, 2, "a", None),
        "swapped": (1, 2, None, None),
        "x": (0, 3, None, None),
        "y": (0, 3, "x", None),
        "empty": (3, 0, None, None),
    }
    empty = column_audit(rows.where("false"), fields).collect()
    assert {tuple(r)[2:5] for r in empty} == {(0, 0, None)}


def test_texts_of_any_length_are_told_apart(spark):
    texts = [None, "", " ", "a" * 31, "a" * 32, "a" * 33, "é" * 16, "é" * 15 + "e", "b" * 5000, "b" * 5000 + " ", "A" * 32]
    rows = spark.createDataFrame([(t, t, t or "") for t in texts * 2], "text string, again string, filled string")
    fields = spark.createDataFrame([], "field string, type string")
    got = {r[0]: tuple(r)[2:5] for r in column_audit(rows, fields).collect()}
    assert got == {"text": (2, 10, None), "again": (2, 10, "text"), "filled": (0, 10, None)}


def test_rows_are_read_twice(spark):
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    fields = spark.createDataFrame([("a", "integer")], "field string, type string")
    for second in (lambda i: i + 1, lambda i: i):
        before = read.value
        rows = spark.createDataFrame([(i, second(i)) for i in range(50)], "a int, b int").mapInArrow(counted, "a int, b int")
        assert len(column_audit(rows, fields).collect()) == 2
        assert read.value - before == 50 * 2


def test_repairs_ignore_case_and_outer_space_only(spark, tmp_path):
    def table(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    table("rent_surveys", [("east End ",), ("East End",), ("Côte",), ("Cote",), (" ",), (None,)], "area string")
    table("listing_snapshots", [("EAST END",), ("EAST END",)], "neighbourhood_cleansed string")
    report = ", ".join(f"{c} string" for c in REPORT_CELLS)
    table("price_reports", [(None, "East  End") + (None,) * 8 + ("1 %",), (None, "east end") + (None,) * 9], report)
    lists = [("R1", "survey", "East End;CÔTE; "), ("R1", "listing", "East End"), ("R2", "listing", "east end "), ("R1", "report", "East End")]
    table("region_aliases", lists, "region_name string, source string, aliases string")
    assert sorted(tuple(r) for r in crosswalk_repairs(spark, str(tmp_path)).collect()) == [
        ("listing", "EAST END", "R1", "East End", 2),
        ("listing", "EAST END", "R2", "east end ", 2),
        ("survey", "Côte", "R1", "CÔTE", 1),
        ("survey", "east End ", "R1", "East End", 1),
    ]
