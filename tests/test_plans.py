"""Physical plans: pushdown, pruning, top-k and no Python evaluation."""

from __future__ import annotations

import pytest

from eventmart import queries
from eventmart.plans import refresh, reports, silver
from eventmart.session import new_run_dir
from eventmart.sources.tables import Warehouse, read_bronze, read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_is_a_take_ordered(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_of(queries.top_episodes_last_7_days(spark, sf0001))


def test_event_scan_gets_pushed_filters_and_pruned_columns(spark, sf0001):
    plan = plan_of(queries.super_listeners_count(spark, sf0001))
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(episode_id)" in plan
    scan = [line for line in plan.splitlines() if "listen_events.parquet" in line][0]
    assert "_source_file" not in scan.split("ReadSchema")[-1]


@pytest.mark.parametrize(
    "name",
    [
        "silver_events",
        "gold_user_engagement",
        "country_ltr_ranking",
        "session_summary_daily",
        "rolling_active_listeners",
        "duplicate_event_report",
        "column_profile",
        "heavy_hitter_episodes_approx",
    ],
)
def test_no_python_evaluation(spark, sf0001, name):
    plan = plan_of(getattr(queries, name)(spark, sf0001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_trailing_window_prunes_stored_partitions(spark, sf0001):
    wh = Warehouse(new_run_dir(spark, "plan-test"))
    refresh.full_refresh(spark, read_bronze(spark, sf0001), wh)
    top = reports.top_episodes(read_table(spark, wh, "gold_episode_daily"))
    top.collect()
    plan = plan_of(top)
    assert "PartitionFilters: [isnotnull(event_date" in plan and "event_date#" in plan
    assert "subquery" in plan.lower()


def test_dimensions_broadcast_only_under_the_bound(spark, sf0001):
    b = read_bronze(spark, sf0001)
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        small = plan_of(silver.build_silver(b.events, b.users, b.episodes))
        large = plan_of(silver.build_silver(b.events, b.users, b.episodes, max_broadcast_rows=0))
    finally:
        spark.conf.set(key, previous)
    assert small.count("BroadcastHashJoin") == 2
    assert "BroadcastHashJoin" not in large and large.count("SortMergeJoin") == 2
