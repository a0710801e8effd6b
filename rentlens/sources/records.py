"""Records of CSV and GeoJSON files that many tasks read at once.

A record may hold line breaks, commas and brackets inside quotes, so a task
that starts in the middle of a file cannot tell where the next record begins.

1. One scan cuts the files into blocks of whole lines and notes for each block
   whether its number of quotes is odd, and how much deeper its brackets end.
2. Running sums of these small notes tell in which state each block starts.
3. Each block is then cut into records by itself.  Only records that reach
   over the end of a block are shuffled, to be put together.

The result does not depend on how Spark splits the files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F

from rentlens.sources.sinks import write_table
from rentlens.sources.storage import fresh_dir

BLOCK_BYTES = 32 << 20
#: Notes of this many blocks are sent to all tasks; more are joined by a shuffle.
BROADCAST_BLOCKS = 2_000_000
_PLACE = ["path", "split", "block"]
_QUOTE, _LINE_END = ord('"'), ord("\n")
#: Change of depth by each byte, and the depth at which the features of a collection lie.
_DEPTH = np.zeros(256, dtype=np.int64)
_DEPTH[[ord("{"), ord("[")]], _DEPTH[[ord("}"), ord("]")]] = 1, -1
_FEATURES = 2

#: For a block's text and the state it starts in: starts and ends of the records in it,
#: with 0 first if one continues there, and no last end if one does not end there.
Cutter = Callable[[bytes, bool, int], tuple[np.ndarray, np.ndarray]]


def _quoted(codes: np.ndarray, at: np.ndarray, quoted: bool) -> np.ndarray:
    """Whether each position lies inside quotes."""
    return (np.searchsorted(np.flatnonzero(codes == _QUOTE), at) + quoted) % 2 == 1


def cut_csv(text: bytes, quoted: bool, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """CSV records, each with its line break."""
    codes = np.frombuffer(text, np.uint8)
    breaks = np.flatnonzero(codes == _LINE_END)
    ends = breaks[~_quoted(codes, breaks, quoted)] + 1
    return np.concatenate(([0], ends[ends < len(text)])), ends


def _plain_json(text: bytes) -> bytes:
    """The text with escaped characters blanked, so that every quote left opens or closes a string."""
    return re.sub(rb"\\.", b"  ", text, flags=re.DOTALL)


def cut_features(text: bytes, quoted: bool, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Objects in the array that a GeoJSON collection holds."""
    text = _plain_json(text)
    codes = np.frombuffer(text, np.uint8)
    brackets = np.flatnonzero(_DEPTH[codes])
    brackets = brackets[~_quoted(codes, brackets, quoted)]
    after = depth + np.cumsum(_DEPTH[codes[brackets]])
    starts = brackets[(codes[brackets] == ord("{")) & (after == _FEATURES + 1)]
    ends = brackets[(codes[brackets] == ord("}")) & (after == _FEATURES)] + 1
    # An object after a colon is a member of another object, not of the array.
    other = np.isin(starts, [m.end() - 1 for m in re.finditer(rb":\s*\{", text)])
    continued = depth > _FEATURES
    dropped = np.flatnonzero(other) + continued
    starts, ends = starts[~other], np.delete(ends, dropped[dropped < len(ends)])
    return np.concatenate(([0], starts)) if continued else starts, ends


def _blocks(separator: bytes, json: bool, block_bytes: int):
    """Join the lines of each split to blocks, with their quotes and depths noted."""

    def note(text: bytes) -> tuple[bool, int, int]:
        codes = np.frombuffer(_plain_json(text) if json else text, np.uint8)
        brackets = np.flatnonzero(_DEPTH[codes]) if json else np.zeros(0, np.int64)
        quoted, change = _quoted(codes, brackets, False), _DEPTH[codes[brackets]]
        return bool(np.count_nonzero(codes == _QUOTE) % 2), int(change[~quoted].sum()), int(change[quoted].sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, split, lines, size = 0, None, [], 0

        def block() -> pa.RecordBatch:
            text = separator.join([*lines, b""])
            columns = [[v] for v in (*split, number, text, *note(text))]
            return pa.record_batch(columns, names=[*_PLACE, "text", "odd", "rise", "rise_if_quoted"])

        for batch in batches:
            columns = batch.column(0), batch.column(1)
            changes = [0, *(np.flatnonzero(np.any([pc.not_equal(c[1:], c[:-1]) for c in columns], axis=0)) + 1), batch.num_rows] if batch.num_rows else []
            for first, last in zip(changes, changes[1:]):
                here = tuple(c[int(first)].as_py() for c in columns)
                if lines and (here != split or size >= block_bytes):
                    yield block()
                    number, lines, size = number + 1, [], 0
                part = batch.column(2).slice(int(first), int(last - first))
                split = here
                lines += part.to_pylist()
                size += part.nbytes
        if lines:
            yield block()

    return run


def _cut(cutter: Cutter, whole: bool):
    """For blocks with their starting states: the records that lie wholly in each, or how many begin there and the broken ones.

    Of a record that reaches over the end of a block, ``head`` is the part in a
    block that it continues in, and ``tail`` the part in the block that it begins in.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text, continued = row["text"], row["quoted"] or row["depth"] > _FEATURES
                starts, ends = cutter(text, row["quoted"], row["depth"])
                if whole:
                    pieces = [text[a:b] for a, b in zip(starts[continued:], ends[continued:])]
                    number = pa.array(row["earlier"] + np.arange(len(pieces)))
                    if pieces:
                        yield pa.record_batch([[row["path"]] * len(pieces), number, pieces], names=["path", "record_no", "record"])
                else:
                    begun = len(starts) - continued
                    head = text[starts[0]:ends[0] if len(ends) else None] if continued and len(starts) else None
                    tail = text[starts[-1]:] if begun > 0 and len(ends) < len(starts) else None
                    columns = [[row[c]] for c in (*_PLACE, "quoted", "depth")]
                    parts = [pa.array([part], pa.binary()) for part in (head, tail)]
                    yield pa.record_batch([*columns, [begun], *parts], names=[*_PLACE, "quoted", "depth", "begun", "head", "tail"])

    return run


def _records(reader: DataFrameReader, root: str, separator: str, cutter: Cutter, json: bool, block_bytes: int) -> DataFrame:
    lines = reader.option("lineSep", separator).text(root)
    spark = lines.sparkSession
    place = "path string, split long, block long"
    scanned = lines.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    blocks = write_table(
        scanned.mapInArrow(_blocks(separator.encode(), json, block_bytes), f"{place}, text binary, odd boolean, rise long, rise_if_quoted long"),
        fresh_dir(spark, "text_blocks"),
    )
    before = Window.partitionBy("path").orderBy("split", "block").rowsBetween(Window.unboundedPreceding, -1)
    quoted = F.coalesce(F.sum(F.col("odd").cast("int")).over(before), F.lit(0)) % 2 == 1
    rise = F.when(F.col("quoted"), F.col("rise_if_quoted")).otherwise(F.col("rise"))
    notes = blocks.select(*_PLACE, "odd", "rise", "rise_if_quoted").withColumn("quoted", quoted)
    states = notes.select(*_PLACE, "quoted", F.coalesce(F.sum(rise).over(before), F.lit(0)).alias("depth"))
    small = blocks.count() <= BROADCAST_BLOCKS

    def placed(table: DataFrame, notes: DataFrame) -> DataFrame:
        return table.join(F.broadcast(notes) if small else notes, _PLACE)

    texts = blocks.select(*_PLACE, "text")
    counted = write_table(
        placed(texts, states).mapInArrow(_cut(cutter, whole=False), f"{place}, quoted boolean, depth long, begun long, head binary, tail binary"),
        fresh_dir(spark, "block_states"),
    )
    earlier = F.coalesce(F.sum("begun").over(before), F.lit(0)).alias("earlier")
    numbered = counted.select(*_PLACE, "quoted", "depth", "begun", earlier)
    whole = placed(texts, numbered).mapInArrow(_cut(cutter, whole=True), "path string, record_no long, record binary")
    ends = F.array(
        F.struct((F.col("earlier") - 1).alias("record_no"), F.lit(False).alias("opens"), F.col("head").alias("record")),
        F.struct((F.col("earlier") + F.col("begun") - 1).alias("record_no"), F.lit(True).alias("opens"), F.col("tail").alias("record")),
    )
    parts = placed(counted.select(*_PLACE, "head", "tail"), numbered).select(*_PLACE, F.inline(ends)).where(F.col("record").isNotNull())
    broken = parts.groupBy("path", "record_no").agg(
        F.array_sort(F.collect_list(F.struct("split", "block", "opens", "record"))).alias("parts")
    )
    # A part without a beginning belongs to an object outside the array of features.
    joined = broken.where(F.col("parts")[0]["opens"]).select("path", "record_no", F.array_join(F.col("parts.record").cast("array<string>"), "").cast("binary").alias("record"))
    return whole.unionByName(joined)


def csv_file_records(reader: DataFrameReader, root: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, record_no, record`` of every CSV record below ``root``, counted from 0 in each file.

    Records are bytes and end with their line break.  Blank lines count.
    """
    return _records(reader, root, "\n", cut_csv, False, block_bytes)


def geojson_file_features(reader: DataFrameReader, root: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``path, record_no, record`` of every feature of the GeoJSON collections below ``root``, counted from 0."""
    return _records(reader, root, "}", cut_features, True, block_bytes)
