"""Jobs read events in small parts and leave no copies or scattered files behind.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from eventmart.plans import incremental
from eventmart.session import SPLIT_BYTES, new_run_dir, use_event_splits
from eventmart.sources.tables import Bronze, Warehouse, create_namespaces, read_table

T0 = dt.datetime(2024, 1, 1)


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_erasure_leaves_no_copies_of_events(spark):
    wh = Warehouse.isolated(new_run_dir(spark, "erasure-test"))
    create_namespaces(spark, wh)
    lineage = "_source_file string, _ingest_ts timestamp"
    plays = [("play", user, "e", f"2024-01-0{day}T08:00:00", "5", "a.json", T0) for user, day in (("u", 1), ("v", 1), ("v", 2))]
    incremental.initialize(spark, Bronze(
        spark.createDataFrame(plays, f"event_type string, user_id string, episode_id string, timestamp string, duration string, {lineage}"),
        spark.createDataFrame([], f"user_id string, signup_date string, country string, {lineage}"),
        spark.createDataFrame([], f"episode_id string, podcast_id string, title string, release_date string, duration_seconds string, {lineage}"),
    ), wh)
    incremental.erase_listeners(spark, wh, ["v"])
    assert [r.user_id for r in read_table(spark, wh, "silver_events").collect()] == ["u"]
    staged = [spark.read.parquet(str(folder)).columns for folder in (local(wh.root) / "_staging").iterdir()]
    assert staged and not [columns for columns in staged if "user_id" in columns]


def test_event_files_are_read_in_small_parts(spark):
    fresh = spark.newSession()
    fresh.conf.unset(SPLIT_BYTES)
    use_event_splits(fresh)
    assert fresh.conf.get(SPLIT_BYTES) == "32m"
    fresh.conf.set(SPLIT_BYTES, "8m")
    use_event_splits(fresh)
    assert fresh.conf.get(SPLIT_BYTES) == "8m"
