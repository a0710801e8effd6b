"""Price estimates cover every listing, explain prices, and never use the listing's own."""

import math
import os

import pyarrow.parquet as pq

from rentlens.plans.estimates import nightly_price_estimates
from tests.conftest import data_root


def test_estimates_explain_prices(spark):
    data_dir = os.path.join(data_root(), "sf0.1")
    rows = nightly_price_estimates(spark, data_dir).collect()
    runs = pq.read_table(f"{data_dir}/listing_snapshots.parquet", columns=["id", "scrape_id"]).to_pydict()
    latest = max(runs["scrape_id"])
    assert sorted(r["id"] for r in rows) == sorted({i for i, s in zip(runs["id"], runs["scrape_id"]) if s == latest})
    assert all(r["estimate"] > 0 for r in rows)
    priced = [(math.log(r["price"]), math.log(r["estimate"])) for r in rows if r["price"]]
    mean = sum(p for p, _ in priced) / len(priced)
    # Room type is all that says much about a price here: its own means explain 0.31, fitted on these rows.
    assert 1 - sum((p - e) ** 2 for p, e in priced) / sum((p - mean) ** 2 for p, _ in priced) >= 0.15


def test_own_price_does_not_change_the_estimate(spark, sf001, tmp_path):
    before = {r["id"]: r["estimate"] for r in nightly_price_estimates(spark, sf001).collect()}
    one = min(before)
    rows = spark.read.parquet(f"{sf001}/listing_snapshots.parquet")
    changed = rows.selectExpr("* except (price)", f"if(id = {one}, '$9,999.00', price) AS price")
    changed.write.parquet(f"{tmp_path}/listing_snapshots.parquet")
    after = {r["id"]: r["estimate"] for r in nightly_price_estimates(spark, str(tmp_path)).collect()}
    assert math.isclose(after[one], before[one])
