"""The price history kept up to date as new monthly report files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.ordering import number_lines
from rentlens.plans.reports import HISTORY_COLUMNS, price_history_rows
from rentlens.sources.files import relative_path
from rentlens.sources.schemas import REPORT_CELLS_SCHEMA
from rentlens.streaming.common import all_batches, file_stream, run_until_caught_up, stream_dirs, write_batch


def lines_schema():
    """Schema of report lines: file, position and the eleven cells."""
    from pyspark.sql import types as T

    return T.StructType(
        [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
        + REPORT_CELLS_SCHEMA.fields
    )


def price_index_history_incremental(
    spark: SparkSession,
    source: str,
    history: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Append the history rows of report files that arrived since the last run.

    The file stream source records every file it has processed in the
    checkpoint, so each file is read once across runs and restarts; a file is
    always processed whole within one batch, so labels are carried down
    within the file.  Each batch's rows are written under its batch id, so a
    replayed batch replaces its own rows.  Returns the whole history so far.
    """
    out, ckpt = stream_dirs(spark, "price_index_history", history, checkpoint)
    lines = file_stream(
        spark, source, REPORT_CELLS_SCHEMA, glob="*.csv", file_format="csv", header="false", escape='"', recursiveFileLookup="true"
    ).select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_block"))

    def append(batch: DataFrame, batch_id: int) -> None:
        positioned = number_lines(batch, "_path", "_block", "line_no")
        named = positioned.withColumn("source_file", relative_path(F.col("_path"), source))
        write_batch(price_history_rows(named), out, batch_id)

    query = (
        lines.writeStream.foreachBatch(append).option("checkpointLocation", ckpt).trigger(availableNow=True).start()
    )
    run_until_caught_up(query)
    history_rows = all_batches(spark, out)
    if history_rows is None:
        return spark.createDataFrame([], price_history_rows(spark.createDataFrame([], lines_schema())).schema)
    return history_rows.select(*HISTORY_COLUMNS)
