"""Writers for job results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.storage import list_names


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write a result as a Parquet table and return the stored table.

    The default mode fails when the output already exists, so a published
    result is never replaced by accident; to replace results, publish
    versions (:mod:`rentlens.sources.versioned`).
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write CSV with a header; cell text is written exactly, never trimmed."""
    out = df.repartition(1) if single_file else df
    (
        out.write.mode(mode)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_json_gzip(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write gzip JSON Lines, one part per partition; NULL fields are omitted."""
    df.write.mode(mode).option("compression", "gzip").option("dateFormat", "yyyy-MM-dd").json(path)


def json_map_text(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row holding a JSON object that maps each key to its value.

    Meant for results with one row per region or similar small dimension.
    """
    entries = F.sort_array(F.collect_list(F.struct(F.col(key), F.col(value))))
    return df.agg(F.to_json(F.map_from_entries(entries)).alias("value"))


def write_json_map(df: DataFrame, key: str, value: str, path: str, mode: str = "errorifexists") -> None:
    """Write a key/value result as a single JSON object, e.g. region to count."""
    json_map_text(df, key, value).coalesce(1).write.mode(mode).text(path)


def read_json_map(spark: SparkSession, path: str) -> DataFrame:
    """Read back a JSON object written by :func:`write_json_map` as key/value rows."""
    text = spark.read.text(path)
    parsed = F.from_json(F.col("value"), "map<string,bigint>")
    return text.select(F.explode(parsed).alias("key", "value"))


def write_named_texts(df: DataFrame, name: str, text: str, path: str, mode: str = "errorifexists") -> None:
    """Write each row's text as a UTF-8 file of its own, in the folder ``<name>=<value>``."""
    df.select(name, text).write.mode(mode).partitionBy(name).text(path)


def read_named_texts(spark: SparkSession, name: str, path: str) -> DataFrame:
    """``(name, value)`` of the files written by :func:`write_named_texts`, one row per file."""
    schema = f"value string, `{name}` string"
    if not any(folder.startswith(f"{name}=") for folder in list_names(spark, path)):
        return spark.createDataFrame([], schema).select(name, "value")
    return spark.read.schema(schema).text(path, wholetext=True).select(name, "value")
