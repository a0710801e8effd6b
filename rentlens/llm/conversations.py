"""Keep only whole conversations of a chat log, and render them for training.

Logs often save a conversation after each turn, so that shorter snapshots are the
beginnings of longer ones.  Every turn gets a hash of all turns up to it; a
conversation whose last hash occurs inside a longer one is dropped.  Of equal
conversations the one with the smallest id stays.

Turns are ordered by number, then role and text; turns repeated in all of them count
once.  A NULL text counts as empty and a NULL role as ``unknown``.  Each row with a NULL
conversation id is a conversation of its own, which is always kept.

A conversation of more than ``PART_CHARS`` characters is given in several parts, as one
row could not hold it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.tables import stored

TURN_FORMAT = "<|%s|>\n%s\n"
PART_CHARS = 1 << 24


def absorbed_conversations(log: DataFrame) -> DataFrame:
    """Ids (``conv_id``) of conversations that begin, or equal, another one, which is ``kept_id``."""
    said = F.coalesce("role", F.lit("unknown")), F.coalesce("text", F.lit(""))
    turns = log.where("conv_id IS NOT NULL").select("conv_id", "turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy("turn", "a", "b")
    placed = turns.withColumn("place", F.row_number().over(order))
    # Exclusive-or of hashes that include the place: equal only for the same turns in the same order.
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key = F.struct("place", *[F.bit_xor(F.xxhash64("place", c)).over(so_far).alias(c) for c in ("a", "b")])
    length = F.count("*").over(Window.partitionBy("conv_id"))
    prefixes = stored(placed.select("conv_id", "place", key.alias("key"), length.alias("length")), "turn-prefixes")
    longest = prefixes.groupBy("key").agg(F.min(F.struct(-F.col("length"), "conv_id")).getField("conv_id").alias("kept_id"))
    whole = prefixes.where("place = length").select("conv_id", "key")
    return whole.join(stored(longest, "longest-conversations"), "key").where("conv_id != kept_id").select("conv_id", "kept_id")


def render_conversations(log: DataFrame, part_chars: int = PART_CHARS) -> DataFrame:
    """One row per part of a maximal conversation: ``conv_id``, ``part`` (from 0), ``n_turns`` and ``text``."""
    turns = log.select("conv_id", "turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    line = F.format_string(TURN_FORMAT, "role", "text")
    single = turns.where("conv_id IS NULL").select("conv_id", F.lit(0).cast("long").alias("part"), F.lit(1).alias("n_turns"), line.alias("text"))
    absorbed = stored(absorbed_conversations(log), "absorbed-conversations")
    kept = turns.where("conv_id IS NOT NULL").join(absorbed, "conv_id", "left_anti")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    turn = F.struct("turn", "role", "text")
    distinct = kept.withColumn("again", turn.eqNullSafe(F.lag(turn).over(order))).where("NOT again")
    before = F.coalesce(F.sum(F.length(line)).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = distinct.select("conv_id", "turn", "role", "text", F.floor(before / part_chars).alias("part"))
    parts = placed.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    lines = F.transform("turns", lambda t: F.format_string(TURN_FORMAT, t["role"], t["text"]))
    return parts.select("conv_id", "part", F.size("turns").alias("n_turns"), F.concat_ws("", lines).alias("text")).unionByName(single)
