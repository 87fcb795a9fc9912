"""Interrupted upserts, split files and broken input lose and invent nothing.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import counted
from eventmart import queries
from eventmart.plans import incremental, silver
from eventmart.session import new_run_dir
from eventmart.sources import tables
from eventmart.sources.tables import Bronze, Warehouse, create_namespaces, read_table, replace_table

LINES = "file_path string, line_no bigint, line string"
T0 = dt.datetime(2024, 1, 1)


def warehouse(spark):
    """A small warehouse with one listener, from Denmark, and one event."""
    wh = Warehouse.isolated(new_run_dir(spark, "recovery-test"))
    create_namespaces(spark, wh)
    lineage = "_source_file string, _ingest_ts timestamp"
    incremental.initialize(spark, Bronze(
        events=spark.createDataFrame(
            [("play", "u", "e", "2024-01-01T08:00:00", "5", "a.json", T0)],
            f"event_type string, user_id string, episode_id string, timestamp string, duration string, {lineage}",
        ),
        users=spark.createDataFrame([("u", "2023-01-01", "DK", "u.csv", T0)], f"user_id string, signup_date string, country string, {lineage}"),
        episodes=spark.createDataFrame(
            [("e", "p", "t", "2023-01-01", "9", "e.csv", T0)],
            f"episode_id string, podcast_id string, title string, release_date string, duration_seconds string, {lineage}",
        ),
    ), wh)
    return wh


def event(kind: str, minute: int) -> str:
    return f'{{"event_type":"{kind}","user_id":"u","episode_id":"e","timestamp":"2024-01-02T08:{minute:02d}:00"}}'


def test_upsert_after_an_interruption_updates_old_dates(spark):
    wh = warehouse(spark)
    at = F.lit(T0 + dt.timedelta(days=1))
    drop = spark.createDataFrame([("v.csv", 1, "user_id,signup_date,country"), ("v.csv", 2, "u,2023-01-01,SE")], LINES)
    incremental.upsert_users(spark, wh, drop, at)  # the first run stops here
    incremental.upsert_users(spark, wh, drop, at)
    incremental.upsert_events(spark, wh, spark.createDataFrame([("b.json", 1, event("play", 1))], LINES), at)
    assert [r.country for r in read_table(spark, wh, "silver_events").collect()] == ["SE", "SE"]
    assert read_table(spark, wh, "bronze_users").count() == 2


def test_a_file_in_two_batches_keeps_every_reject(spark):
    wh = warehouse(spark)
    for line in (1, 2, 2):  # the second batch is retried
        batch = spark.createDataFrame([("c.json", line, event("skip", line))], LINES)
        incremental.upsert_events(spark, wh, batch, F.lit(T0))
    assert read_table(spark, wh, "silver_events_rejected").count() == 2


def test_build_queries_store_their_tables(spark, sf0001):
    for built, rows in ((queries.build_quarantine, queries.events_quarantine), (queries.build_episode_daily, queries.gold_episode_daily)):
        stored = built(spark, sf0001)
        assert stored.inputFiles() and counted(stored.collect()) == counted(rows(spark, sf0001).select(stored.columns).collect())


def test_a_replacement_that_stops_before_the_switch_keeps_all_old_rows(spark, monkeypatch):
    wh = warehouse(spark)
    old = counted(read_table(spark, wh, "silver_events").collect())
    with monkeypatch.context() as patch:
        run = type(spark).sql

        def stop(session, text, *args, **kwargs):
            if "SET LOCATION" in text:
                raise RuntimeError("stopped before the switch")
            return run(session, text, *args, **kwargs)

        patch.setattr(type(spark), "sql", stop)
        with pytest.raises(RuntimeError):
            replace_table(read_table(spark, wh, "silver_events").where("false"), wh, "silver_events")
    assert counted(read_table(spark, wh, "silver_events").collect()) == old
    replace_table(read_table(spark, wh, "silver_events").where("false"), wh, "silver_events")
    assert read_table(spark, wh, "silver_events").count() == 0


def test_a_half_done_write_of_dates_is_completed(spark, monkeypatch):
    wh = warehouse(spark)
    rows = read_table(spark, wh, "silver_events")
    want = counted(rows.withColumn("country", F.lit("SE")).collect())

    def stop(session, wh, table, path):  # the old date is gone, the new one isn't there yet
        tables.empty_dates(wh, table, session.sql("SELECT DATE'2024-01-01' AS event_date"))
        raise RuntimeError("stopped in the switch")

    with monkeypatch.context() as patch:
        patch.setattr(tables, "_swap_partitions", stop)
        with pytest.raises(RuntimeError):
            tables.overwrite_partitions(rows.withColumn("country", F.lit("SE")), wh, "silver_events")
    assert read_table(spark, wh, "silver_events").count() == 0
    tables.finish_writes(spark, wh)
    assert counted(read_table(spark, wh, "silver_events").collect()) == want


def test_marts_are_renewed_after_an_interruption(spark):
    wh = warehouse(spark)
    at = F.lit(T0 + dt.timedelta(days=1))
    drop = spark.createDataFrame([("b.json", 1, event("play", 1))], LINES)
    incremental.upsert_events(spark, wh, drop, at)  # the run stops before the marts
    incremental.refresh_gold(spark, wh)
    assert read_table(spark, wh, "gold_episode_daily").count() == 2


def test_small_dimensions_are_not_a_reason_to_move_events(spark, monkeypatch):
    """A merge broadcasts dimensions of few rows, whatever Spark estimates their size to be."""
    wh = warehouse(spark)
    enrich, plans = silver.enrich, []

    def seen(*args, **kwargs):
        rows = enrich(*args, **kwargs)
        plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return rows

    monkeypatch.setattr(silver, "enrich", seen)
    key = "spark.sql.autoBroadcastJoinThreshold"
    previous = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        incremental.upsert_events(spark, wh, spark.createDataFrame([("b.json", 1, event("play", 1))], LINES), F.lit(T0))
        incremental.reprocess_dates(spark, wh, "2024-01-01", "2024-01-02")
    finally:
        spark.conf.set(key, previous)
    assert len(plans) == 2 and not [plan for plan in plans if "SortMergeJoin" in plan]
    assert read_table(spark, wh, "silver_events").count() == 2
