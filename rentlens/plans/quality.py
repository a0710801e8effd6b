"""Row checks on raw listing scrapes before cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions import currency_to_int
from rentlens.operators.crosswalk import alias_bridge
from rentlens.operators.stats import REVIEW_SCORES
from rentlens.sources import fresh_dir, read_table
from rentlens.sources.sinks import write_table
from rentlens.sources.tables import ALIASES, LISTINGS

REASONS = ("bad_price", "no_coordinates", "score_out_of_range", "unknown_neighbourhood")


def check_listing_rows(raw: DataFrame, aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw listing rows into ``(passed, quarantined)``.

    ``passed`` holds the rows that fail no check, unchanged.  ``quarantined``
    holds one row per failed check: ``id, scrape_id, last_scraped, reason``;
    repeated input rows repeat.  Known neighbourhood names come from the
    small crosswalk, joined by hash.
    """
    known = alias_bridge(aliases, "listing").select(F.col("alias").alias("_known")).distinct()
    flagged = raw.join(known, raw["neighbourhood_cleansed"] == known["_known"], "left")
    out_of_range = F.lit(False)
    for c in REVIEW_SCORES:
        out_of_range = out_of_range | F.coalesce((F.col(c) < 0) | (F.col(c) > 5), F.lit(False))
    checks = [
        F.when(F.col("price").isNotNull() & currency_to_int("price").isNull(), F.lit(REASONS[0])),
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit(REASONS[1])),
        F.when(out_of_range, F.lit(REASONS[2])),
        F.when(F.col("_known").isNull(), F.lit(REASONS[3])),
    ]
    with_reasons = flagged.withColumn("_reasons", F.filter(F.array(*checks), lambda r: r.isNotNull()))
    passed = with_reasons.where(F.size("_reasons") == 0).drop("_known", "_reasons")
    quarantined = with_reasons.select(
        "id", "scrape_id", "last_scraped", F.explode("_reasons").alias("reason")
    )
    return passed, quarantined


def validate_listing_rows(spark: SparkSession, data_dir: str, output: str | None = None, passed_output: str | None = None) -> DataFrame:
    """Write failing listing rows with their reasons to a quarantine table and return it.

    The rows that fail nothing are written unchanged to ``passed_output``.
    """
    passed, quarantined = check_listing_rows(read_table(spark, data_dir, LISTINGS), read_table(spark, data_dir, ALIASES))
    write_table(passed, passed_output or fresh_dir(spark, "valid_listings"))
    return write_table(quarantined, output or fresh_dir(spark, "listing_quarantine"))
