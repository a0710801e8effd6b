"""Group documents whose word shingles overlap by 80 % or more (Jaccard).

1. Each text becomes a set of word-shingle hashes and a SuperMinHash signature.
   Every shingle visits the signature's places in its own random order, and
   its value at a place is its rank there plus a fraction; the smallest value
   at each place is kept.  Once a text's places are all filled, later ranks
   cannot win and are not computed.
2. Texts with equal sets are one from here on.  Signatures are cut into bands,
   and texts that share a band belong to one candidate group.
3. Each text is first compared with the text that shares most of its bands, many
   such texts at a time and in parallel.  This joins most copies of a text.
4. Candidate groups that still fall into several clusters are compared again.  The
   largest cluster is dealt over many tasks; each holds all other texts of the group.
   If these are too many for one task, the group is split in blocks, and each pair
   of blocks is a task.  No candidate is left out.
5. Connected components over the edges give the result.

A comparison uses the full sets.  A text can only reach the threshold with one that
holds one of its rarest shingles, so only those are counted.  Texts already joined
in a task are not compared again, and each join is one edge, so a task with n texts
gives fewer than n edges.

With 40 bands of 7 rows, two texts at exactly 80 % share a band with
probability 0.9999, and more similar ones with a higher one.  Candidate groups
join through texts in between, which makes a loss rarer still.

NULL texts and texts without words have an empty set and no links.  Rows with
a NULL id are not compared; they are their own group.  Rows that share an id
count as one document with several texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentlens.llm.bloom import build_filter, tester
from rentlens.llm.shingles import mix, shingle_sets
from rentlens.llm.tables import slices_by_size, stored
from rentlens.operators.graph import components

BANDS, ROWS = 40, 7
PLACES = 281  # a prime above BANDS * ROWS; the last place is not used
BLOCK_SHINGLES = 1_500_000
CHUNKS_PER_BLOCK = 15
_SLICE_BYTES = 1 << 20


def signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures, one row of ``PLACES`` values for each set."""
    sets = len(bounds) - 1
    owner = np.repeat(np.arange(sets), np.diff(bounds))
    empty = np.uint64(0xFFFFFFFFFFFFFFFF)
    out = np.full(sets * PLACES, empty, dtype=np.uint64)
    # The order in which a shingle visits the places: first + rank * step modulo a prime.
    first = (shingles % np.uint64(PLACES)).astype(np.int64)
    step = (mix(shingles) % np.uint64(PLACES - 1)).astype(np.int64) + 1
    place = first
    for rank in range(PLACES):
        salt = np.uint64((rank + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
        value = mix(shingles + salt) >> np.uint64(10) | np.uint64(rank << 54)
        np.minimum.at(out, owner * PLACES + place, value)
        unfilled = (out.reshape(sets, PLACES) == empty).any(axis=1)
        going = unfilled[owner]
        if not going.any():
            break
        if not going.all():
            shingles, owner, place, step = shingles[going], owner[going], place[going], step[going]
        place = (place + step) % PLACES
    return out.reshape(sets, PLACES)


def _bands(signature: np.ndarray) -> np.ndarray:
    rows = signature[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    out = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        out = mix(out * np.uint64(0x5DEECE66D9B4A1C5) + rows[:, :, k])
    return out


def _encoded(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def _describe(words: int):
    """For batches of (id, text): set size, two set hashes and the band hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [n or 0 for n in pa.compute.binary_length(batch.column(1)).to_pylist()]
            for a, b in slices_by_size(sizes, _SLICE_BYTES):
                part = batch.slice(a, b - a)
                sets, bounds = shingle_sets(_encoded(part.column(1).to_pylist()), words)
                counts = np.diff(bounds)
                sums = [np.concatenate(([np.uint64(0)], np.cumsum(x, dtype=np.uint64))) for x in (sets, mix(sets ^ np.uint64(0xA5A5A5A5)))]
                one, two = (s[bounds[1:]] - s[bounds[:-1]] for s in sums)
                bands = _bands(signatures(sets, bounds)).astype("<u8")
                yield pa.record_batch(
                    [part.column(0), pa.array(counts.astype(np.int64)), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                     pa.array([x.tobytes() for x in bands], pa.binary())],
                    names=["id", "n_shingles", "set_1", "set_2", "bands"],
                )

    return run


def _split_bands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each band hash of a text."""
    for frame in frames:
        for a in range(0, len(frame), 2000):
            part = frame.iloc[a : a + 2000]
            yield pd.DataFrame({"band": np.frombuffer(b"".join(part["bands"]), "<i8"), "id": np.repeat(part["id"].to_numpy(), BANDS)})


def links(shingles: np.ndarray, bounds: np.ndarray, group: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Edges that connect all sets of one group whose similarity reaches ``percent``.

    A set joined to another one through earlier edges gets no further edge.
    """
    n = len(bounds) - 1
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(n), sizes)
    _, codes = np.unique(mix(shingles + mix(group.astype(np.uint64))[owner]), return_inverse=True)
    order = np.argsort(codes, kind="stable")
    holders = owner[order]
    often = np.bincount(codes)
    begin = np.concatenate(([0], np.cumsum(often)))
    root = np.arange(n)
    members: dict[int, list[int]] = {}
    found = []
    marked = np.zeros(len(often), dtype=bool)
    # Texts whose shingles are common in the group first: they join most of it at once.
    spread = np.add.reduceat(often[codes], bounds[:-1]) / sizes if n else np.zeros(0)
    for i in np.argsort(-spread, kind="stable"):
        own = codes[bounds[i] : bounds[i + 1]]
        rarest = np.argsort(often[own], kind="stable")[: len(own) - (len(own) * percent + 99) // 100 + 1]
        probes = own[rarest]
        if often[probes].max() == 1:
            continue
        near = np.unique(np.concatenate([holders[begin[c] : begin[c + 1]] for c in probes]))
        near = near[(root[near] != root[i]) & (100 * sizes[near] >= percent * len(own)) & (100 * len(own) >= percent * sizes[near])]
        if not len(near):
            continue
        marked[own] = True
        starts = np.concatenate(([0], np.cumsum(sizes[near])))
        flat = np.arange(starts[-1]) + np.repeat(bounds[near] - starts[:-1], sizes[near])
        shared = np.add.reduceat(marked[codes[flat]].astype(np.int64), starts[:-1])
        marked[own] = False
        for j in near[100 * shared >= percent * (len(own) + sizes[near] - shared)]:
            if root[i] != root[j]:
                found.append((int(i), int(j)))
                big, small = root[i], root[j]
                if len(members.get(big, ())) < len(members.get(small, ())):
                    big, small = small, big
                moved = members.pop(small, [small])
                root[moved] = big
                members.setdefault(big, [big]).extend(moved)
    return found


def _compare(words: int, percent: int):
    """For rows sorted by ``task``: compare the texts of each task, a few tasks at a time."""

    def edges(rows: list[pd.DataFrame]) -> pd.DataFrame:
        frame = pd.concat(rows)
        sets, bounds = shingle_sets(_encoded(frame["text"]), words)
        ids = frame["id"].to_numpy()
        pairs = links(sets, bounds, frame["task"].to_numpy(), percent)
        return pd.DataFrame({"u": [ids[a] for a, _ in pairs], "v": [ids[b] for _, b in pairs]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for frame in frames:
            cuts = np.flatnonzero(np.diff(frame["task"].to_numpy())) + 1
            for part in np.split(np.arange(len(frame)), cuts):
                part = frame.iloc[part]
                if size > 4 * _SLICE_BYTES and part["task"].iloc[0] != waiting[-1]["task"].iloc[-1]:
                    yield edges(waiting)
                    waiting, size = [], 0
                waiting.append(part)
                size += int(part["text"].str.len().sum())
        if waiting:
            yield edges(waiting)

    return run


def near_copy_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """One row per input row: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id among the documents that links lead to,
    the document itself included; ``kept`` marks the row that has this id.
    Other columns of ``docs`` are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType
    shape = StructType([StructField("id", id_type)] + [StructField(c, LongType()) for c in ("n_shingles", "set_1", "set_2")])
    described = stored(texts.mapInArrow(_describe(shingle_words), shape.add("bands", "binary")), "shingle-sets")

    # One document stands for all with the same set.
    key = ["n_shingles", "set_1", "set_2"]
    filled = described.where("n_shingles > 0 and id is not null")
    sets = stored(filled.groupBy(*key).agg(F.min(F.struct("id", "bands")).alias("first")).select(*key, "first.*"), "distinct-sets")

    band_rows = sets.select("id", "bands").mapInPandas(_split_bands, StructType([StructField("band", LongType()), StructField("id", id_type)]))
    band_rows = stored(band_rows, "bands")
    hubs = stored(band_rows.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub"), "band-hubs")
    shared = stored(band_rows.join(hubs, "band").groupBy("id", "hub").agg(F.count("*").alias("n")), "shared-bands")
    candidates = components(shared.select(F.col("hub").alias("u"), F.col("id").alias("v")))
    edge = StructType([StructField("u", id_type), StructField("v", id_type)])
    lengths = sets.select("id", "n_shingles")

    def compared(tasks: DataFrame) -> DataFrame:
        """Links among the texts of each task, stored."""
        tasks = stored(tasks.distinct(), "comparison-tasks")
        chosen = tester(docs.sparkSession, build_filter(tasks.select(F.xxhash64("id")), tasks.count()))
        dealt = texts.where(chosen(F.xxhash64("id"))).join(tasks, "id").repartition("task").sortWithinPartitions("task")
        return stored(dealt.mapInPandas(_compare(shingle_words, percent), edge), "links")

    def chunks(size: Column) -> Column:
        return F.ceil(size * CHUNKS_PER_BLOCK / block_shingles).cast("int")

    def chunk(count: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(count)).cast("int")

    closest = shared.where("id != hub").groupBy("id").agg(F.max(F.struct("n", "hub")).getField("hub").alias("hub")).join(lengths, "id")
    followed = closest.groupBy("hub").agg(chunks(F.sum("n_shingles")).alias("chunks"))
    followers = closest.join(followed, "hub").select("id", F.xxhash64("hub", chunk("chunks")).alias("task"))
    leaders = followed.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    close = compared(followers.union(leaders.select("hub", F.xxhash64("hub", "chunk"))))

    clusters = components(close).withColumnRenamed("root", "cluster")
    members = candidates.join(clusters, "node", "left").select(F.col("node").alias("id"), "root", F.coalesce("cluster", "node").alias("cluster"))
    members = stored(members.join(lengths, "id"), "candidates")
    sizes = members.groupBy("root", "cluster").agg(F.sum("n_shingles").alias("size"))
    split = sizes.groupBy("root").agg(F.max(F.struct("size", "cluster")).alias("main"), F.sum("size").alias("size"), F.count("*").alias("n")).where("n > 1")
    split = split.select(
        "root", F.col("main.cluster").alias("main"), (F.col("size") - F.col("main.size") > block_shingles).alias("in_blocks"),
        chunks(F.col("main.size")).alias("chunks"), F.ceil(F.col("size") / block_shingles).cast("int").alias("blocks"),
    )
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    by_chunk = F.transform(F.when(F.col("cluster") == F.col("main"), F.array(chunk("chunks"))).otherwise(every), lambda k: F.xxhash64("root", k))
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), chunk("blocks"))
    by_block = F.transform(others, lambda k: F.xxhash64("root", F.least(k, chunk("blocks")), F.greatest(k, chunk("blocks"))))
    again = members.join(split, "root").select("id", F.explode(F.when(F.col("in_blocks"), by_block).otherwise(by_chunk)).alias("task"))
    roots = components(close.union(compared(again)))

    labels = stored(sets.join(roots, sets["id"] == roots["node"], "left").select(*key, F.coalesce("root", "id").alias("root")), "set-labels")
    # A text of several documents may carry any of their ids, so take the smallest per label.
    joined = described.drop("bands").join(labels, key, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("root", "id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col(id_col).eqNullSafe(F.col("component_id"))
    )


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The documents with one of each near-copy group, all columns kept."""
    groups = near_copy_groups(docs, id_col, text_col, shingle_words, percent)
    dropped = stored(groups.where("not kept").select(F.col(id_col).alias("dropped_id")).distinct(), "near-copies")
    listed = tester(docs.sparkSession, build_filter(dropped.select(F.xxhash64("dropped_id")), dropped.count()))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("key")).withColumn("maybe", listed(F.xxhash64("key")))
    checked = rows.where("maybe").join(dropped, F.col("key") == F.col("dropped_id"), "left_anti")
    return rows.where("not maybe").select("row").union(checked.select("row")).select("row.*")
