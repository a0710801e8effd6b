"""Find passages that an earlier document already holds, with their places in the text.

A passage is a run of at least ``LEAST_WORDS`` words, in any case; it may start and end
anywhere, also inside a sentence.  In scripts without spaces between words, each
character counts as a word.  Of equal passages the first one, in order of document id
and place, stays.  Shorter ones are common phrases and stay, unless they are complete lines
of at least ``LEAST_LINE_WORDS`` words, such as footers and license lines.

Every run of ``LEAST_WORDS`` words is a window, and a passage is a chain of windows that
occur earlier.  To compare few of them, each window has an anchor: of the shorter runs
of ``ANCHOR_WORDS`` words in it, the one with the smallest hash.  Equal windows have equal
anchors, so only windows whose anchor occurs twice are compared.  Neighbouring windows
with one anchor form a block; where all blocks of an anchor are equal, the block is
compared in place of its windows.  A short line is a block with an anchor of its own.

NULL texts and texts without words have no windows.  Rows that share both id and text
count as one document; those that share only an id, or have none, are told apart by a
hash of their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from rentlens.llm.bloom import MAX_FILTER_BYTES, build_filter, may_hold
from rentlens.llm.shingles import mix
from rentlens.llm.tables import slices_by_size, stored

LEAST_WORDS = 40
LEAST_LINE_WORDS = 12
ANCHOR_WORDS = 20
_SLICE_CHARS = 1 << 20
_BASE = 0x5DEECE66D9B4A1C5  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese: written without spaces between words.
_UNSPACED = ((0xE00, 0xFFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3041, 0x30FF), (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point, its lower case, and whether it is space (1) or a word by itself (2)."""
    lower, kind = np.arange(0x110000, dtype=np.uint32), np.zeros(0x110000, np.uint8)
    for code in range(0x20000):
        small = chr(code).lower()
        lower[code] = ord(small) if len(small) == 1 else code
        kind[code] = chr(code).isspace()
    for first, last in _UNSPACED:
        kind[first : last + 1] = 2
    return lower, kind


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each run of values, the same wherever the run lies."""
    size = 1 << len(values).bit_length()
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _powers(_INVERSE, size)[starts])


def words(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a text starts, and its hash; works through about a megabyte at a time."""
    lower, kind = _characters()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    found, begin = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))], 0
    while begin < len(codes):
        end = begin + _SLICE_CHARS
        while end < len(codes) and not kind[codes[end]]:
            end += 1
        part = codes[begin:end]
        kinds = np.concatenate(([1], kind[part], [1]))
        here, edge = kinds[1:-1] != 1, kinds[1:-1] == 2
        starts = np.flatnonzero(here & (edge | (kinds[:-2] > 0)))
        ends = np.flatnonzero(here & (edge | (kinds[2:] > 0))) + 1
        found.append((starts + begin, _run_hashes(lower[part], starts, ends)))
        begin = end
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def _smallest(values: np.ndarray, span: int) -> np.ndarray:
    """The place of the first smallest value in each run of ``span`` values."""
    at, size = np.arange(len(values)), 1
    while size < span:
        step = min(size, span - size)
        less = values[step:] < values[:-step]
        at, values = np.where(less, at[step:], at[:-step]), np.where(less, values[step:], values[:-step])
        size += step
    return at


@dataclass
class Runs:
    """Runs of words: the number of their text, hashes of their anchor and words, and offsets.

    ``free`` is where an equal run may start at the earliest to count as a repeat.
    """

    text: np.ndarray
    anchor: np.ndarray
    key: np.ndarray
    start: np.ndarray
    end: np.ndarray
    free: np.ndarray

    def where(self, chosen: np.ndarray) -> Runs:
        return Runs(*(column[chosen] for column in vars(self).values()))

    def joined(self, other: Runs) -> Runs:
        return Runs(*map(np.concatenate, zip(vars(self).values(), vars(other).values())))

    def repeat_themselves(self) -> np.ndarray:
        """Whether each run equals an earlier one of its text that it does not overlap."""
        order = np.lexsort((self.start, self.key, self.text))
        text, key = self.text[order], self.key[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (text[1:] != text[:-1]) | (key[1:] != key[:-1])
        first = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
        out = np.zeros(len(order), dtype=bool)
        out[order] = self.free[first] <= self.start[order]
        return out


def runs_of(texts: list[str], least_words: int = LEAST_WORDS) -> tuple[Runs, Runs, Runs]:
    """All windows, blocks and short lines of the texts; each run ends where the next word starts."""
    begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
    joined = "\n".join(texts)
    places, hashes = words(joined)
    bounds = np.searchsorted(places, begins)
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    at = np.flatnonzero(np.arange(len(places)) + least_words <= bounds[1:][text])
    places = np.append(places, begins[-1])

    def runs(first: np.ndarray, last: np.ndarray, free: np.ndarray, anchor: np.ndarray) -> Runs:
        """Runs from a word up to another, by their numbers."""
        of = text[first]
        offset = lambda word: np.minimum(places[word], begins[of + 1] - 1) - begins[of]
        return Runs(of, anchor, _run_hashes(hashes, first, last), offset(first), offset(last), offset(free))

    breaks = np.searchsorted(places[:-1], [0, *(m.start() for m in re.finditer("\n", joined)), len(joined)])
    size = np.diff(breaks)
    short_line = np.flatnonzero((size >= LEAST_LINE_WORDS) & (size < least_words))
    first, last = breaks[short_line], breaks[short_line + 1]
    lines = runs(first, last, last, mix(_run_hashes(hashes, first, last)))
    if not len(at):
        none = lines.where(np.zeros(0, np.int64))
        return none, none, lines
    short = min(ANCHOR_WORDS, least_words)
    every = np.arange(len(hashes) - short + 1)
    smaller = _run_hashes(hashes, every, every + short)
    anchor_at = _smallest(smaller, least_words - short + 1)[at]
    new = np.flatnonzero(np.diff(anchor_at, prepend=-1))
    last = at[np.append(new[1:], len(at)) - 1]
    windows = runs(at, at + least_words, at + least_words, smaller[anchor_at])
    blocks = runs(at[new], last + least_words, at[new] + least_words, smaller[anchor_at[new]])
    return windows, blocks, lines


def _slices(frames: Iterator[pd.DataFrame], least_words: int) -> Iterator[tuple[pd.DataFrame, Runs, Runs, Runs]]:
    for frame in frames:
        for a, b in slices_by_size([len(t or "") for t in frame["text"]], _SLICE_CHARS):
            yield frame.iloc[a:b], *runs_of([t or "" for t in frame["text"].iloc[a:b]], least_words)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = LEAST_WORDS, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """One row per passage to remove: the id, ``start``, ``end``, ``first_id`` and ``text_hash``.

    Offsets count characters of the original text; ``first_id`` is the first document
    that holds the passage's first ``least_words`` words; ``text_hash`` is Spark's
    ``xxhash64`` of the text, for rows that share an id.  The size of the filters changes
    only how many runs are compared.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))

    def anchors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for _, _, blocks, lines in _slices(frames, least_words):
            both = blocks.joined(lines)
            yield pd.DataFrame({"anchor": both.anchor.view(np.int64), "key": both.key.view(np.int64)})

    counted = texts.mapInPandas(anchors, "anchor long, key long").groupBy("anchor").agg(F.count("*").alias("n"), (F.min("key") != F.max("key")).alias("differ"))
    repeated = stored(counted.where("n > 1").select("anchor", "differ"), "repeated-anchors")
    differing = repeated.where("differ").select("anchor")
    filters = spark.sparkContext.broadcast([build_filter(df, df.count(), max_bytes=max_filter_bytes) for df in (repeated.select("anchor"), differing)])

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        twice, differ = filters.value
        for rows, windows, blocks, lines in _slices(frames, least_words):
            anchors = blocks.anchor.view(np.int64)
            whole = blocks.where(may_hold(twice, anchors) & ~may_hold(differ, anchors))
            # A line has no windows that could be compared in its place.
            again = lines.where(may_hold(twice, lines.anchor.view(np.int64)))
            for runs in (whole, again, windows.where(may_hold(differ, windows.anchor.view(np.int64)))):
                yield pd.DataFrame({
                    "id": rows["id"].iloc[runs.text].array, "text_hash": rows["text_hash"].iloc[runs.text].array, "start": runs.start, "end": runs.end,
                    "anchor": runs.anchor.view(np.int64), "key": runs.key.view(np.int64), "again": runs.repeat_themselves(),
                })

    id_field = StructField("id", texts.schema["id"].dataType)
    places = [StructField(c, IntegerType()) for c in ("start", "end")]
    text_hash, *keys = [StructField(c, LongType()) for c in ("text_hash", "anchor", "key")]
    found = texts.mapInPandas(compared, StructType([id_field, text_hash, *places, *keys, StructField("again", BooleanType())]))
    document = F.struct("id", "text_hash")  # a NULL id comes before all others
    earliest = found.groupBy("anchor", "key").agg(F.min(document).alias("first"), F.count("*").alias("n"))
    earliest = stored(earliest.where("n > 1").drop("n"), "repeated-windows")
    later = found.join(earliest, ["anchor", "key"]).where(F.col("again") | ~document.eqNullSafe(F.col("first"))).withColumn("first_id", F.col("first.id"))
    # Windows that overlap or touch form one passage.
    in_order = Window.partitionBy("id", "text_hash").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begun = later.select("id", "text_hash", "start", "end", "first_id", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int").alias("new"))
    numbered = begun.withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    merged = numbered.groupBy("id", "text_hash", "passage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max(F.when(F.col("new") == 1, F.col("first_id"))).alias("first_id")
    )
    return merged.select(F.col("id").alias(id_col), "start", "end", "first_id", "text_hash")


def cut_passages(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans."""
    kept, at = [], 0
    for start, end in sorted(spans):
        kept.append(text[at:start])
        at = max(at, end)
    return "".join(kept) + text[at:]
