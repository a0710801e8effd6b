"""Tables that are replaced or upserted by publishing numbered versions.

A table folder holds ``version-00000001``, ``version-00000002``, ...; a version counts
once its write has committed (Spark's ``_SUCCESS`` marker), and readers take
the newest committed one.  Publishing never deletes anything: a new version
is written beside the old ones, and a half-written version left by a crash is
skipped by readers and passed over by the next publish.  Read such a table with
:func:`read_current`: Spark finds no files in the table folder itself, so a plain
read of it fails rather than mixing versions.

The current-listing table is kept by id.  An upsert writes only its own rows, as
``changes-00000002`` and so on, and readers keep the greatest row per id of the
newest version and the changes after it.  After ``MAX_CHANGES`` upserts the
merged table is published as a version.  Keeping the greatest ``(last_scraped,
scrape_id)`` is idempotent and ignores arrival order, so replaying rows after
a failure, or re-applying a scrape, leaves the table as it was.
"""

from __future__ import annotations

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.listings import latest_per_listing
from rentlens.sources.storage import list_names, path_exists

_VERSION = "version-"
_CHANGES = "changes-"
MAX_CHANGES = 16


def _numbers(spark: SparkSession, target: str) -> tuple[list[int], list[int], int]:
    """Committed versions, committed changes since the newest of them, and the highest number in use."""
    committed: dict[str, list[int]] = {_VERSION: [], _CHANGES: []}
    highest = 0
    for name in list_names(spark, target):
        for prefix, numbers in committed.items():
            if name.startswith(prefix) and name[len(prefix):].isdigit():
                highest = max(highest, int(name[len(prefix):]))
                if path_exists(spark, f"{target}/{name}/_SUCCESS"):
                    numbers.append(int(name[len(prefix):]))
    versions = sorted(committed[_VERSION])
    since = sorted(n for n in committed[_CHANGES] if not versions or n > versions[-1])
    return versions, since, highest


def _path(target: str, number: int, prefix: str = _VERSION) -> str:
    return f"{target}/{prefix}{number:08d}"


def read_current(spark: SparkSession, target: str) -> DataFrame | None:
    """The newest committed state of the table, or None if there is none."""
    versions, changes, _ = _numbers(spark, target)
    if not versions:
        return None
    table = spark.read.parquet(_path(target, versions[-1]))
    if not changes:
        return table
    changed = spark.read.schema(table.schema).parquet(*[_path(target, n, _CHANGES) for n in changes])
    return latest_per_listing(table.unionByName(changed))


def current_path(spark: SparkSession, target: str) -> str | None:
    """Where the newest committed version lies, for tables in other formats than Parquet."""
    versions, _, _ = _numbers(spark, target)
    return _path(target, versions[-1]) if versions else None


def next_path(spark: SparkSession, target: str) -> str:
    """Where to write the next version."""
    return _path(target, _numbers(spark, target)[2] + 1)


def publish_version(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the table's next version and return the stored copy."""
    spark = df.sparkSession
    path = next_path(spark, target)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def replace_groups(df: DataFrame, target: str, column: str) -> None:
    """Store rows so that each value of ``column`` among them replaces all earlier rows with that value.

    Each value gets a folder of its own in the table's next version.  The folders of
    other values, and replaced ones, stay as they are.
    """
    parts = df.withColumn("part", F.col(column)).hint("rebalance", "part")
    parts.write.mode("errorifexists").partitionBy("part").parquet(next_path(df.sparkSession, target))


def group_paths(spark: SparkSession, target: str) -> dict[str, str]:
    """The folder that holds the current rows of each value, by the value's text."""
    found: dict[str, str] = {}
    for version in _numbers(spark, target)[0]:
        for name in list_names(spark, _path(target, version)):
            if name.startswith("part="):
                found[unquote(name.removeprefix("part="))] = f"{_path(target, version)}/{name}"
    return found


def read_groups(spark: SparkSession, target: str, values: Collection[object] | None = None) -> DataFrame | None:
    """Current rows of a table kept by :func:`replace_groups`, or None if there are none.

    Only the files of the given values are opened; without ``values``, those of all.
    """
    paths = group_paths(spark, target)
    if values is not None:
        paths = {value: paths[value] for value in map(str, values) if value in paths}
    return spark.read.parquet(*paths.values()) if paths else None


def upsert_latest(updates: DataFrame, target: str) -> DataFrame:
    """Merge rows into the table at ``target`` keeping the latest row per id; returns the table."""
    spark = updates.sparkSession
    versions, changes, highest = _numbers(spark, target)
    latest = latest_per_listing(updates)
    if not versions:
        return publish_version(latest, target)
    latest.write.mode("errorifexists").parquet(_path(target, highest + 1, _CHANGES))
    table = read_current(spark, target)
    return publish_version(table, target) if len(changes) + 1 >= MAX_CHANGES else table
