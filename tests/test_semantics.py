"""Small cases for the pipeline's rules and edge cases, each with its expected rows.

Ids, titles and times are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from eventmart.plans import gold, reports, silver

EVENTS = "event_type string, user_id string, episode_id string, timestamp string, duration string, _source_file string, _ingest_ts timestamp"
USERS = "user_id string, signup_date string, country string, _source_file string, _ingest_ts timestamp"
EPISODES = "episode_id string, podcast_id string, title string, release_date string, duration_seconds string, _source_file string, _ingest_ts timestamp"

T0 = dt.datetime(2023, 10, 1)


def ev(spark, rows):
    return spark.createDataFrame(
        [(t, u, e, ts, d, f, i or T0) for (t, u, e, ts, d, f, i) in rows], EVENTS
    )


def users(spark, rows):
    return spark.createDataFrame([(u, s, c, "u.csv", i or T0) for (u, s, c, i) in rows], USERS)


def episodes(spark, rows):
    return spark.createDataFrame([(e, p, t, r, d, "e.csv", i or T0) for (e, p, t, r, d, i) in rows], EPISODES)


@pytest.fixture
def dims(spark):
    return (
        users(spark, [("U1", "2022-11-30", "NO", None)]),
        episodes(spark, [("E1", "P7", "Fjord walks", "2023-02-14", "640", None)]),
    )


def test_one_survivor_for_each_key_and_one_reject_for_each_invalid_row(spark, dims):
    u, e = dims
    at = "2023-10-05T06:15:00"
    rows = [("seek", "U1", "E1", at, "31", f"f{i}", None) for i in range(4)]
    rows += [("complete", "U1", "E1", at, "640", "f0", None), ("skip", "U1", "E1", at, None, "f0", None)]
    rows += [("pause", "U1", None, at, None, "f1", None)] * 3
    events = ev(spark, rows)
    got = {(r.event_type, r.duration, r.country, r.episode_title) for r in silver.build_silver(events, u, e).collect()}
    assert got == {("seek", 31, "NO", "Fjord walks"), ("complete", 640, "NO", "Fjord walks")}
    assert silver.quarantine(events).count() == 4


def test_marts_follow_their_definitions(spark):
    day, next_day = dt.date(2024, 2, 28), dt.date(2024, 2, 29)
    rows = [
        ("nina", "walks", "complete", day, 320, "NO", 640),
        ("nina", "walks", "complete", next_day, 640, "NO", 640),
        ("nina", "boats", "pause", day, 12, "NO", 900),
        ("omar", "walks", "play", day, None, "EG", 640),
        ("omar", "boats", "complete", day, 90, "EG", 900),
    ]
    s = spark.createDataFrame(
        [(*r, r[1].title()) for r in rows],
        "user_id string, episode_id string, event_type string, event_date date, duration int, "
        "country string, episode_duration_seconds int, episode_title string",
    )
    daily = {(r.episode_id, r.event_date): (r.play_count, r.complete_count) for r in gold.episode_daily(s).collect()}
    assert daily[("walks", day)] == (1, 1) and daily[("walks", next_day)] == (0, 1) and daily[("boats", day)] == (0, 1)
    ltr = {r.country: r.avg_listen_through_rate for r in gold.country_ltr(s).collect()}
    assert ltr == {"NO": pytest.approx(0.75), "EG": pytest.approx(0.1)}


def test_null_type_is_quarantined_with_reasons(spark):
    events = ev(
        spark,
        [
            (None, "U1", "E1", "2023-10-01T10:00:00", None, "f", None),
            ("PLAY", None, None, "2023-10-01T10:00:00Z", None, "f", None),
            ("PLAY", None, None, "2023-10-01T10:00:00Z", None, "f", None),
        ],
    )
    q = sorted(silver.quarantine(events).collect(), key=lambda r: len(r.reject_reasons))
    assert q[0].reject_reasons == ["event_type_invalid"]
    assert q[1].reject_reasons == ["user_id_null", "episode_id_null", "event_type_invalid", "timestamp_invalid"]
    assert len(q) == 3


@pytest.mark.parametrize(
    "text",
    ["2024-01-05T10:00:00Z", "2024-01-05T10:00:00.123", "2024-01-05 10:00:00", "2024-02-30T10:00:00", "1704291180000", ""],
)
def test_only_exact_timestamps_are_valid(spark, text):
    events = ev(spark, [("play", "U1", "E1", text, None, "f", None)])
    assert silver.valid_events(events).count() == 0
    assert silver.quarantine(events).collect()[0].reject_reasons == ["timestamp_invalid"]


def test_durations_parse_strictly_and_rows_stay(spark, dims):
    u, e = dims
    texts = ["abc", "12.5", "", " 42 ", "-5", "1234.0", "99999999999"]
    events = ev(spark, [("play", "U1", "E1", f"2023-10-01T10:00:{i:02d}", d, "f", None) for i, d in enumerate(texts)])
    got = {r.event_ts.second: r.duration for r in silver.build_silver(events, u, e).collect()}
    assert got == {0: None, 1: None, 2: None, 3: 42, 4: -5, 5: None, 6: None}


def test_survivor_rule(spark, dims):
    u, e = dims
    later = T0 + dt.timedelta(hours=1)
    events = ev(
        spark,
        [
            ("play", "U1", "E1", "2023-10-01T10:00:00", "200", "b", None),
            ("play", "U1", "E1", "2023-10-01T10:00:00", "100", "c", None),
            ("seek", "U1", "E1", "2023-10-01T10:00:00", "5", "a", None),
            ("seek", "U1", "E1", "2023-10-01T10:00:00", "9", "z", later),
            ("pause", "U1", "E1", "2023-10-01T10:00:00", None, "a", None),
            ("pause", "U1", "E1", "2023-10-01T10:00:00", "7", "b", None),
        ],
    )
    got = {r.event_type: (r.duration, r._source_file) for r in silver.build_silver(events, u, e).collect()}
    assert got == {"play": (100, "c"), "seek": (9, "z"), "pause": (7, "b")}


def test_dimension_latest_landing_wins_and_never_multiplies(spark):
    later = T0 + dt.timedelta(days=1)
    u = users(spark, [("U1", "2023-01-01", "DE", None), ("U1", "x", "FR", later), ("U1", "2023-01-02", "UK", None), (None, "2023-01-01", "US", None)])
    d = {r.user_id: r for r in silver.dim_users(u).collect()}
    assert list(d) == ["U1"] and d["U1"].country == "FR" and d["U1"].signup_date is None
    e = episodes(spark, [("E1", None, "t", "2023-01-01", "0", None)])
    events = ev(spark, [("play", "U1", "E1", "2023-10-01T10:00:00", None, "f", None)] * 3)
    assert silver.build_silver(events, u, e).count() == 1


def test_top_episodes_window_and_ties(spark):
    anchor = dt.date(2024, 3, 31)
    rows = [(f"ep_{i:02d}", f"t{i}", anchor, 0, 1, 1.0) for i in range(11)]
    rows += [("ep_old", "old", anchor - dt.timedelta(days=8), 0, 50, 1.0)]
    rows += [("ep_edge", "edge", anchor - dt.timedelta(days=7), 0, 2, 1.0)]
    daily = spark.createDataFrame(
        rows,
        "episode_id string, episode_title string, event_date date, play_count bigint, complete_count bigint, avg_duration_seconds double",
    )
    got = [r.episode_id for r in reports.top_episodes(daily).collect()]
    assert got == ["ep_edge"] + [f"ep_{i:02d}" for i in range(9)]


def test_ltr_is_a_mean_of_uncapped_ratios_and_keeps_unknown_users(spark):
    u = users(spark, [("U1", "2023-01-01", "UK", None)])
    e = episodes(
        spark,
        [("E1", "P", "a", "2023-01-01", "100", None), ("E2", "P", "b", "2023-01-01", "400", None), ("E0", "P", "c", "2023-01-01", "0", None)],
    )
    events = ev(
        spark,
        [
            ("complete", "U1", "E1", "2023-10-01T10:00:00", "200", "f", None),
            ("complete", "U1", "E2", "2023-10-01T11:00:00", "100", "f", None),
            ("complete", "U1", "E0", "2023-10-01T12:00:00", "100", "f", None),
            ("complete", "U9", "E1", "2023-10-01T13:00:00", "50", "f", None),
        ],
    )
    s = silver.build_silver(events, u, e)
    ltr = {r.country: (r.avg_listen_through_rate, r.completions) for r in gold.country_ltr(s).collect()}
    assert ltr == {"UK": (1.125, 2), None: (0.5, 1)}
    daily = {r.episode_id: r.complete_count for r in gold.episode_daily(s).collect()}
    assert daily["E0"] == 1
    ranking = reports.country_ranking(gold.country_ltr(s)).collect()
    assert [(r.country, r.avg_ltr_percentage) for r in ranking] == [("UK", 112.5), (None, 50.0)]


def test_super_listeners_count_episodes_not_events(spark, dims):
    u, _ = dims
    e = episodes(spark, [(f"E{i}", "P", "t", "2023-01-01", "100", None) for i in range(4)])
    rows = [
        ("play", "U1", "E0", "2023-10-01T10:00:00", None, "f", None),
        ("complete", "U1", "E0", "2023-10-01T10:30:00", None, "f", None),
        ("play", "U1", "E1", "2023-10-01T11:00:00", None, "f", None),
        ("pause", "U1", "E2", "2023-10-01T12:00:00", None, "f", None),
    ]
    s = silver.build_silver(ev(spark, rows), u, e)
    assert reports.super_listeners_count(s).collect()[0][0] == 0
    eng = gold.user_engagement(s, exact=True).collect()[0]
    assert (eng.listen_events, eng.distinct_episodes) == (3, 3)
    s2 = silver.build_silver(ev(spark, rows + [("play", "U1", "E3", "2023-10-01T13:00:00", None, "f", None)]), u, e)
    assert reports.super_listeners_count(s2).collect()[0][0] == 1


def test_case_and_empty_ids(spark, dims):
    u, e = dims
    events = ev(
        spark,
        [
            ("PLAY", "U1", "E1", "2023-10-01T10:00:00", None, "f", None),
            ("play", "", "E1", "2023-10-01T10:00:00", "-5", "f", None),
        ],
    )
    s = silver.build_silver(events, u, e).collect()
    assert [(r.user_id, r.duration, r.country) for r in s] == [("", -5, None)]


def test_empty_input(spark, dims):
    u, e = dims
    events = spark.createDataFrame([], EVENTS)
    s = silver.build_silver(events, u, e)
    assert s.count() == 0 and silver.quarantine(events).count() == 0
    assert reports.top_episodes(gold.episode_daily(s)).count() == 0
    assert reports.country_ranking(gold.country_ltr(s)).count() == 0
    assert reports.super_listeners_count(s).collect()[0][0] == 0


def test_results_do_not_depend_on_partitioning(spark, dims):
    u, e = dims
    rows = [("play", "U1", "E1", f"2023-10-01T10:{m:02d}:00", str(m), f"f{m % 3}", None) for m in range(60)] * 3
    events = ev(spark, rows)
    a = sorted(map(tuple, silver.build_silver(events, u, e).collect()))
    b = sorted(map(tuple, silver.build_silver(events.repartition(7), u, e).collect()))
    assert a == b and len(a) == 60


def test_conservation(spark, dims):
    u, e = dims
    rows = [
        ("play", "U1", "E1", "2023-10-01T10:00:00", None, "f", None),
        ("play", "U1", "E1", "2023-10-01T10:00:00", None, "g", None),
        (None, "U1", "E1", "2023-10-01T10:00:00", None, "f", None),
        ("play", None, "E1", "bad", None, "f", None),
    ]
    events = ev(spark, rows)
    landed = events.count()
    assert landed == silver.quarantine(events).count() + silver.valid_events(events).count()
    assert silver.build_silver(events, u, e).count() == 1


def test_schema_of_silver_is_declared(spark, dims):
    from eventmart.sources.tables import SILVER_EVENTS

    u, e = dims
    events = ev(spark, [("play", "U1", "E1", "2023-10-01T10:00:00", "1", "f", None)])
    got = silver.build_silver(events, u, e).schema
    assert [(f.name, f.dataType) for f in got.fields] == [(f.name, f.dataType) for f in SILVER_EVENTS.fields]
    assert isinstance(got["event_date"].dataType, T.DateType)
