"""Name matching through the region crosswalk.

The crosswalk row for a region and a source holds a ``;``-separated list of
the names that source uses for the region.  Exploding the lists gives a
bridge table ``(region_name, source, alias)``; matching a name is then an
equi-join on ``alias``, which Spark plans as a hash join, where testing list
membership row by row would need a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.functions import split_aliases


def alias_bridge(aliases: DataFrame, source: str | None = None) -> DataFrame:
    """One row per distinct ``(region_name, source, alias)``.

    Lists are split on ``;`` without trimming; a NULL list gives no rows, an
    empty list or piece gives the alias ``''``; a name repeated within a
    list appears once.
    """
    rows = aliases if source is None else aliases.where(F.col("source") == source)
    return (
        rows.select("region_name", "source", F.explode(split_aliases("aliases")).alias("alias"))
        .distinct()
    )


def crosswalk_join(df: DataFrame, aliases: DataFrame, key: str, source: str) -> DataFrame:
    """Attach ``region_name`` to every row whose ``key`` a region's list holds.

    A row named by two regions appears once for each; rows naming no region
    are dropped.  The bridge is small and fixed by the map, so Spark can
    broadcast it and the large side is never shuffled for the match.
    """
    bridge = alias_bridge(aliases, source).select("region_name", F.col("alias").alias("_alias"))
    return df.join(bridge, df[key] == bridge["_alias"], "inner").drop("_alias")


def join_measures(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Inner equi-join of two measure tables on the area key, keeping one key column.

    Every matching pair counts, so an area printed twice on both sides gives
    four rows, as the rent pairing requires.
    """
    return left.join(right, key, "inner")
