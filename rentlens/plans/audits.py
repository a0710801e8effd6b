"""Audits of the input tables: crosswalk names that nearly match, empty and copied columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.operators.crosswalk import alias_bridge
from rentlens.plans.reports import data_lines
from rentlens.sources import read_table
from rentlens.sources.tables import ALIASES, DICTIONARY, LISTINGS, REPORTS, SURVEYS


def _folded(name: str) -> Column:
    """A name without outer white space and in lower case."""
    return F.lower(F.trim(F.col(name), F.lit(" \t\r\n")))


def crosswalk_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source names that match no alias exactly, with the aliases they would match if folded.

    Folding ignores case and outer white space.  Names are counted before
    they are compared, so the joins see each name of a source once.
    """
    names = {
        "survey": read_table(spark, data_dir, SURVEYS).select(F.col("area").alias("name")),
        "listing": read_table(spark, data_dir, LISTINGS).select(F.col("neighbourhood_cleansed").alias("name")),
        "report": data_lines(read_table(spark, data_dir, REPORTS)).select(F.col("c1").alias("name")),
    }
    counted = None
    for source, rows in names.items():
        per_name = rows.groupBy("name").agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(source).alias("source"), "*")
        counted = per_name if counted is None else counted.unionByName(per_name)
    bridge = alias_bridge(read_table(spark, data_dir, ALIASES))
    exact = bridge.select("source", F.col("alias").alias("name"))
    lost = counted.join(exact, ["source", "name"], "left_anti").withColumn("_folded", _folded("name"))
    alike = bridge.withColumn("_folded", _folded("alias")).where(F.col("_folded") != "")
    return lost.join(alike, ["source", "_folded"]).select("source", "name", "region_name", "alias", "n_rows")


def _comparable(field: T.StructField) -> Column:
    """The column with -0.0 read as 0.0."""
    column = F.col(f"`{field.name}`")
    return column + F.lit(0.0).cast(field.dataType) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else column


def _likely_copies(rows: DataFrame) -> tuple[list[int], list[tuple[int, int]]]:
    """The NULLs of every column, and the places of all pairs of filled columns of one type that may be equal in every row.

    Columns that agree have the same sum of their cells' hashes.
    """
    fields = rows.schema.fields
    nulls = [F.count_if(F.col(f"`{f.name}`").isNull()) for f in fields]
    # Copies add the same numbers in the same order, so their sums agree exactly.
    sums = [F.sum(F.xxhash64(_comparable(f)).cast("double")) for f in fields]
    n_rows, *found = rows.agg(F.count(F.lit(1)), *nulls, *sums).first()
    n_null, sums = found[: len(fields)], found[len(fields) :]
    filled = [i for i in range(len(fields)) if n_null[i] < n_rows]
    pairs = [(i, j) for j in filled for i in filled if i < j and fields[i].dataType == fields[j].dataType and sums[i] == sums[j]]
    return n_null, pairs


def _distinct_counts(rows: DataFrame, pairs: list[tuple[int, int]]) -> dict[int, int]:
    """The number of distinct values of every column that holds one, by its place.

    Every cell becomes a row of its column's place and its text, long text as a
    digest, so equal cells collapse within each task before the shuffle and no
    column's values meet in one task.  Each of ``pairs`` follows as a column
    that holds a value only where the two differ.
    """
    def key(field: T.StructField) -> Column:
        # Text shorter than a digest stands for itself, so it never equals one.
        text = _comparable(field).cast("string")
        return F.when(F.octet_length(text) < 32, text.cast("binary")).otherwise(F.unhex(F.sha2(text, 256)))

    columns = [F.col(f"`{c}`") for c in rows.columns]
    keys = [key(f) for f in rows.schema.fields]
    keys += [F.when(~columns[i].eqNullSafe(columns[j]), F.lit(b"")) for i, j in pairs]
    cells = [F.struct(F.lit(place).alias("place"), k.alias("key")) for place, k in enumerate(keys)]
    present = rows.select(F.inline(F.array(*cells))).where(F.col("key").isNotNull())
    return dict(present.distinct().groupBy("place").agg(F.count(F.lit(1))).collect())


def column_audit(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """NULLs, distinct values, copied columns and dictionary type of every column of ``rows``."""
    names = rows.columns
    n_null, pairs = _likely_copies(rows)
    n_distinct = _distinct_counts(rows, pairs)
    copy_of: dict[int, str] = {}
    for place, (i, j) in enumerate(pairs, len(names)):
        if place not in n_distinct:
            copy_of.setdefault(j, names[i])
    columns = rows.sparkSession.createDataFrame(
        [(c, i + 1, n_null[i], n_distinct.get(i, 0), copy_of.get(i)) for i, c in enumerate(names)],
        "column_name string, position int, n_null bigint, n_distinct bigint, copy_of string",
    )
    types = dictionary.groupBy(F.col("field").alias("column_name")).agg(F.min("type").alias("dictionary_type"))
    return columns.join(types, "column_name", "left").select(*columns.columns, "dictionary_type")


def listing_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The empty and copied columns of the listing table, beside what the data dictionary says."""
    return column_audit(read_table(spark, data_dir, LISTINGS), read_table(spark, data_dir, DICTIONARY))
