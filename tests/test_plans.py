"""Physical plans: no nested-loop joins, no Python evaluation, no global windows on big tables."""

import json

import pytest

from rentlens.plans.catalog import JOBS

# Jobs whose only global window or ordering runs over a table bounded by a
# small dimension (room types, scrape runs, the top-k result).
BOUNDED_GLOBAL_WINDOWS = {"index_room_types", "matched_price_index", "top_hosts_by_listings"}
# Model fits run many Spark ML jobs; their plans are checked by the model tests.
MODEL_JOBS = {"rating_drivers", "rating_model_r2", "rating_predictions", "rating_drivers_per_scrape", "nightly_price_estimates"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _global_windows(df) -> int:
    nodes = json.loads(df._jdf.queryExecution().sparkPlan().toJSON())
    return sum(1 for n in nodes if n.get("class", "").endswith("WindowExec") and not n.get("partitionSpec"))


@pytest.mark.parametrize("name", sorted(set(JOBS) - MODEL_JOBS))
def test_plan_shape(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    plan = _plan(df)
    assert "BroadcastNestedLoopJoin" not in plan
    assert "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # A window without partition keys runs in one task.
    assert (_global_windows(df) > 0) == (name in BOUNDED_GLOBAL_WINDOWS)
