"""Incremental jobs must equal a full batch build over every landed row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import counted
from eventmart import queries
from eventmart.plans import incremental, silver
from eventmart.session import new_run_dir
from eventmart.sources.tables import Warehouse, create_namespaces, read_bronze, read_table


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def test_reprocess_rebuilds_range_only(spark, folder):
    wh = Warehouse.isolated(new_run_dir(spark, "reprocess-test"))
    create_namespaces(spark, wh)
    incremental.initialize(spark, read_bronze(spark, folder), wh)
    outside = F.col("event_date") < F.lit("2024-03-01").cast("date")
    outside_before = counted(read_table(spark, wh, "silver_events").where(outside).collect())
    got = incremental.reprocess_dates(spark, wh, "2024-03-01", "2024-03-07")
    b = read_bronze(spark, folder)
    want = silver.build_silver(b.events, b.users, b.episodes).where(
        F.col("event_date").between("2024-03-01", "2024-03-07")
    )
    assert counted(got.collect()) == counted(want.collect())
    assert counted(read_table(spark, wh, "silver_events").where(outside).collect()) == outside_before


def test_quarantine_replay_equals_rebuild_over_repaired_feed(spark, folder):
    wh = Warehouse.isolated(new_run_dir(spark, "replay-test"))
    create_namespaces(spark, wh)
    b = read_bronze(spark, folder)
    incremental.initialize(spark, b, wh)
    passed = incremental.replay_quarantine(spark, wh)
    repaired = incremental.normalize_event_type(b.events)
    want = counted(silver.build_silver(repaired, b.users, b.episodes).collect())
    assert counted(read_table(spark, wh, "silver_events").collect()) == want
    cols = ["user_id", "episode_id", "timestamp", "duration", "_source_file", "_ingest_ts"]
    assert counted(read_table(spark, wh, "silver_events_rejected").select(*cols).collect()) == counted(
        silver.quarantine(repaired).select(*cols).collect()
    )
    assert passed.count() > 0
    again = incremental.replay_quarantine(spark, wh)
    assert again.count() == 0
    assert counted(read_table(spark, wh, "silver_events").collect()) == want
