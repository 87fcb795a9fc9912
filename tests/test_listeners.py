"""Erasure, country history and concurrent listens on small made-up feeds."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from compare import counted
from eventmart.plans import incremental, quality
from eventmart.plans.concurrency import peak_concurrent_listens
from eventmart.session import new_run_dir
from eventmart.sources.tables import SPECS, Bronze, Warehouse, create_namespaces, read_table

T0 = dt.datetime(2024, 1, 1)
LINEAGE = "_source_file string, _ingest_ts timestamp"


def feeds(spark) -> Bronze:
    dice = random.Random(2)
    # User_3 with other case and spaces is the same listener on request, user_30 isn't.
    ids = ["user_3", "user_30", " User_3", "user_1", None, "user_3\t"]
    events = [
        (dice.choice(["play", "complete", "skip"]), dice.choice(ids), f"e{dice.randrange(3)}",
         f"2024-01-0{dice.randrange(1, 4)}T08:{dice.randrange(60):02d}:00", str(dice.randrange(90)), "a.json", T0)
        for _ in range(120)
    ] + [("play", "user_3", "e1", "2024-01-09T08:00:00", "5", "a.json", T0)]  # the only event of its date
    return Bronze(
        events=spark.createDataFrame(
            events, f"event_type string, user_id string, episode_id string, timestamp string, duration string, {LINEAGE}"
        ),
        users=spark.createDataFrame(
            [(u, "2023-01-01", "DK", "u.csv", T0) for u in ids], f"user_id string, signup_date string, country string, {LINEAGE}"
        ),
        episodes=spark.createDataFrame(
            [("e1", "p", "t", "2023-01-01", "60", "e.csv", T0)],
            f"episode_id string, podcast_id string, title string, release_date string, duration_seconds string, {LINEAGE}",
        ),
    )


def built(spark, bronze: Bronze) -> Warehouse:
    wh = Warehouse.isolated(new_run_dir(spark, "listeners-test"))
    create_namespaces(spark, wh)
    incremental.initialize(spark, bronze, wh)
    return wh


def test_erasure_equals_a_rebuild_without_the_listener(spark):
    bronze = feeds(spark)
    wh = built(spark, bronze)
    before = {t: read_table(spark, wh, t).count() for t in SPECS if t != "user_country_history"}
    removed = {r.table_name: r for r in incremental.erase_listeners(spark, wh, ["USER_3 "]).collect()}
    others = F.coalesce(~F.trim(F.lower(F.regexp_replace("user_id", "\t", ""))).isin("user_3"), F.lit(True))
    want = built(spark, Bronze(bronze.events.where(others), bronze.users.where(others), bronze.episodes))
    for table in before:
        left = counted(read_table(spark, wh, table).collect())
        assert left == counted(read_table(spark, want, table).collect()), table
        if table in removed:
            assert (removed[table].rows_removed, removed[table].rows_left) == (before[table] - left.total(), left.total())
    assert len(removed) == 7 and removed["silver_events"].rows_removed > 0
    again = incremental.erase_listeners(spark, wh, ["user_3", "nobody"]).collect()
    assert [r.rows_removed for r in again] == [0] * 7


def test_country_history_takes_drops_in_any_order(spark):
    wh = Warehouse.isolated(new_run_dir(spark, "history-test"))
    create_namespaces(spark, wh)
    incremental.initialize(spark, feeds(spark), wh, build_layers=False)
    lines = "file_path string, line_no bigint, line string"
    drops = [(9, ["user_1,SE", "new,NO"]), (3, ["user_1,SE"]), (5, ["user_1,DK", "user_30,"]), (3, ["user_1,SE"]), (7, ["new,NO"])]
    for day, rows in drops:
        drop = spark.createDataFrame([(f"{day}.csv", i, x) for i, x in enumerate(["user_id,country", *rows], 1)], lines)
        incremental.upsert_user_country_history(spark, wh, drop, F.lit(T0 + dt.timedelta(days=day)))
        stored = counted(read_table(spark, wh, "user_country_history").collect())
        assert stored == counted(quality.user_country_history(read_table(spark, wh, "bronze_users")).collect())
    versions = read_table(spark, wh, "user_country_history").where("user_id = 'user_1'").orderBy("valid_from").collect()
    assert [(v.country, v.valid_from.day) for v in versions] == [("DK", 1), ("SE", 4), ("DK", 6), ("SE", 10)]


def test_peaks_equal_a_plain_sweep(spark):
    dice = random.Random(6)
    listens = [(T0 + dt.timedelta(seconds=dice.randrange(3 * 86_400)), dice.choice([1, 60, 900, 4000])) for _ in range(600)]
    listens += [(T0 + dt.timedelta(days=1, seconds=600 * i), 600) for i in range(5)]  # one ends as the next starts
    listens += [(T0 + dt.timedelta(days=5, hours=23), 3 * 86_400), (T0, None), (T0, 0), (T0, -5)]
    rows = [("play", at, seconds) for at, seconds in listens] + [("pause", T0, 50_000)]
    moments: dict[dt.datetime, int] = {}
    for at, seconds in listens:
        if seconds and seconds > 0:
            moments[at] = moments.get(at, 0) + 1
            end = at + dt.timedelta(seconds=seconds)
            moments[end] = moments.get(end, 0) - 1
    for day in range(12):
        moments.setdefault(T0 + dt.timedelta(days=day), 0)
    want, level = {}, 0
    for at in sorted(moments):
        level += moments[at]
        if level > want.get(at.date(), (0, None))[0]:
            want[at.date()] = (level, at)
    silver = spark.createDataFrame(rows, "event_type string, event_ts timestamp, duration int")
    got = peak_concurrent_listens(silver).collect()
    assert {r.event_date: (r.peak_listens, r.peak_at) for r in got} == want
    assert peak_concurrent_listens(silver.where("false")).count() == 0
