"""Shared plumbing for the streaming jobs: sources, runs and batch-keyed outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rentlens.sources import fresh_dir
from rentlens.sources.schemas import LISTING_SCHEMA
from rentlens.sources.storage import is_folder, list_names, path_exists
from rentlens.sources.tables import LISTINGS, table_path

_BATCH = "batch-"


def file_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    glob: str = "*.parquet",
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """New files matching ``glob`` in ``folder``, read as a stream of rows."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.format(file_format).load(folder)


def listing_stream(spark: SparkSession, data_dir: str, glob: str | None = None, **kw) -> DataFrame:
    """The listing scrape rows arriving in ``data_dir`` as a stream of Parquet files.

    ``glob`` picks the files.  By default they are the listing table itself,
    whether it is one file or a folder of part files; a missing table is an
    error, not an empty stream.  Rows are read with the 75-column listing schema.
    """
    table = table_path(data_dir, LISTINGS)
    if glob is None and is_folder(spark, table):
        return file_stream(spark, table, LISTING_SCHEMA, "*.parquet", **kw)
    if glob is None and not path_exists(spark, table):
        raise FileNotFoundError(f"no listing table at {table}")
    return file_stream(spark, data_dir, LISTING_SCHEMA, glob or f"{LISTINGS}.parquet", **kw)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to process what has arrived."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_dirs(spark: SparkSession, label: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    out = output or fresh_dir(spark, label)
    return out, checkpoint or f"{out}/_checkpoint"


def write_batch(df: DataFrame, output: str, batch_id: int) -> None:
    """Write one micro-batch's rows to a new folder named by its batch id.

    A batch replayed after a failure writes the same rows to another folder
    of the same id; readers take one committed folder per id, so nothing is
    deleted and no row counts twice.
    """
    df.write.mode("errorifexists").parquet(f"{output}/{_BATCH}{batch_id:010d}-{uuid.uuid4().hex}")


def committed_batches(spark: SparkSession, output: str) -> dict[int, str]:
    """One committed folder per batch id written by :func:`write_batch`."""
    chosen: dict[int, str] = {}
    for name in list_names(spark, output):
        if not name.startswith(_BATCH):
            continue
        number = name[len(_BATCH):].split("-", 1)[0]
        if number.isdigit() and int(number) not in chosen and path_exists(spark, f"{output}/{name}/_SUCCESS"):
            chosen[int(number)] = f"{output}/{name}"
    return chosen


def latest_batch(spark: SparkSession, output: str) -> DataFrame | None:
    """The rows of the highest committed batch, or None before any batch."""
    done = committed_batches(spark, output)
    return spark.read.parquet(done[max(done)]) if done else None


def all_batches(spark: SparkSession, output: str) -> DataFrame | None:
    """The rows of every committed batch, each batch once, or None before any batch."""
    done = committed_batches(spark, output)
    return spark.read.parquet(*[done[k] for k in sorted(done)]) if done else None
