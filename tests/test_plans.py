"""Plan properties that matter at scale: no Python in the hot path, pruned scans and
no window that pulls a whole fact table into one task."""

import pytest

from vitrine.plans import  quality

# Jobs whose un-partitioned windows run over one row per day, page or year, not over raw rows.
BOUNDED_GLOBAL_WINDOWS = {"check_daily_request_anomalies"}


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def single_partition_windows(plan: str) -> int:
    lines = plan.splitlines()
    found = 0
    for i, line in enumerate(lines):
        if "Window [" in line:
            for nxt in lines[i + 1:]:
                if "Exchange" in nxt:
                    found += "SinglePartition" in nxt
                    break
    return found


def test_filters_reach_the_scan(spark, small_dir):
    plan = plan_text(quality.check_status_not_in_set(spark, small_dir))
    assert "PushedFilters: [In(http_status" in plan


def test_top_one_per_key_is_limited_before_the_shuffle(spark, small_dir):
    """A hot key (an object requested on every run) reaches the final task as one row per partition."""
    from vitrine.sources import responses
    from vitrine.tables import read_table
    plan = plan_text(responses.latest_ok_responses(read_table(spark, small_dir, "api_responses")))
    partial = plan.index("WindowGroupLimit [object_id")
    assert "Partial" in plan[plan.index("Exchange hashpartitioning(object_id"):]
    assert partial < plan.index("Exchange hashpartitioning(object_id")
