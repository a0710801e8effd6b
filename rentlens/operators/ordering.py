"""Row order within files, carrying labels down, and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.sources.sinks import write_table
from rentlens.sources.storage import fresh_dir


def number_lines(df: DataFrame, path_col: str, block_col: str, position_col: str = "line_no") -> DataFrame:
    """Number rows by their position in their file, from 1.

    ``df`` must carry each row's file path and split offset taken at the scan,
    with no shuffle in between.  A split's rows are consecutive within one
    task, so a row's index in its split is its task row id minus the split's
    first row id; a split's offset is the row count of the earlier splits of
    its file.  Only one small row per split is grouped and ordered, so a
    file of any size never lands in one task.  The rows are stored with their
    ids in the shared folder first: a second scan could cut the files into
    other splits when executors have come or gone.
    """
    with_id = write_table(df.withColumn("_rid", F.monotonically_increasing_id()), fresh_dir(df.sparkSession, "lines"))
    splits = with_id.groupBy(path_col, block_col).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(path_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    positioned = with_id.join(offsets, [path_col, block_col], "inner")
    position = F.col("_offset") + F.col("_rid") - F.col("_first") + 1
    return positioned.withColumn(position_col, position).drop("_rid", "_first", "_offset")


def with_file_position(df: DataFrame, path_col: str = "source_path", position_col: str = "line_no") -> DataFrame:
    """Number each row of a file scan by its position in its file, from 1.

    Must be applied straight to a file scan.  See :func:`number_lines`.
    """
    scanned = df.withColumns({path_col: F.col("_metadata.file_path"), "_block": F.col("_metadata.file_block_start")})
    return number_lines(scanned, path_col, "_block", position_col).drop("_block")


def carry_down(df: DataFrame, column: str, file_col: str, position_col: str, block: int = 4096) -> DataFrame:
    """Replace NULLs in ``column`` with the latest earlier non-NULL value of the same file.

    Leading NULLs stay NULL and values never cross files.  Rows are filled
    within blocks of ``block`` consecutive positions; the value carried into
    a block comes from a small table with one row per block, so no window
    ever holds more than ``block`` rows, however large a file is.
    """
    blocked = df.withColumn("_blk", F.floor((F.col(position_col) - 1) / block))
    within = Window.partitionBy(file_col, "_blk").orderBy(position_col).rowsBetween(Window.unboundedPreceding, 0)
    filled = blocked.withColumn("_in", F.last(column, ignorenulls=True).over(within))
    per_block = blocked.groupBy(file_col, "_blk").agg(
        F.max_by(F.col(column), F.when(F.col(column).isNotNull(), F.col(position_col))).alias("_last")
    )
    before = Window.partitionBy(file_col).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carries = per_block.select(file_col, "_blk", F.last("_last", ignorenulls=True).over(before).alias("_carry"))
    joined = filled.join(carries, [file_col, "_blk"], "inner")
    return joined.withColumn(column, F.coalesce(F.col("_in"), F.col("_carry"))).drop("_blk", "_in", "_carry")
