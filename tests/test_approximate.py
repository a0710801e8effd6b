"""Approximate answers stay within their stated error of the exact ones."""

import math

import pytest

from rentlens.plans import boundaries, listings, markets


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_listings_within_two_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    from pyspark.sql import functions as F

    exact = listings.listings(spark, data_dir).groupBy("scrape_id").agg(F.count_distinct("id")).collect()
    exact = {r[0]: r[1] for r in exact}
    approx = {r[0]: r[1] for r in listings.approx_distinct_listings_per_scrape(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.02 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_distinct_hosts_within_five_percent(spark, request, folder):
    from pyspark.sql import functions as F

    from rentlens.plans.markets import _regional_rows

    data_dir = request.getfixturevalue(folder)
    rows = _regional_rows(spark, data_dir, ["host_id"], dedupe=False)
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy("region_name", "scrape_id").agg(F.count_distinct("host_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in markets.approx_distinct_hosts_by_region(spark, data_dir).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_approximate_quantiles_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    priced = boundaries._priced_points(spark, data_dir).where("price IS NOT NULL").select("region", "scrape_id", "price")
    groups = {}
    for r in priced.collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    result = boundaries.approx_price_quantiles_by_region(spark, data_dir).collect()
    assert {(r["region"], r["scrape_id"]) for r in result} == set(groups)
    for r in result:
        values = sorted(groups[(r["region"], r["scrape_id"])])
        n = len(values)
        assert r["n_priced"] == n
        for p, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, p)
            # Ranks are multiples of 1/n, so small groups can only come within 1/n of p.
            assert min(abs(k / n - p) for k in ranks) <= 0.01 + 1.0 / n, (r, p)
