"""Marts attach names and countries to their summaries, so events are not moved for them.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from compare import counted
from eventmart import queries
from eventmart.plans import gold

T0 = dt.datetime(2024, 1, 1)
LINEAGE = "_source_file string, _ingest_ts timestamp"


@pytest.fixture
def folder(spark, tmp_path):
    """Two known and one unknown listener and episode, one event sent twice."""
    events = [
        ("play", "u1", "e1", "2024-01-01T08:00:00", "10", "a.json", T0),
        ("play", "u1", "e1", "2024-01-01T08:00:00", "30", "b.json", T0 + dt.timedelta(days=1)),
        ("complete", "u1", "e2", "2024-01-01T09:00:00", "5", "a.json", T0),
        ("complete", "u2", "e1", "2024-01-02T09:00:00", None, "a.json", T0),
        ("pause", "u3", "e3", "2024-01-02T09:00:00", "7", "a.json", T0),
    ]
    tables = {
        "listen_events": (events, f"event_type string, user_id string, episode_id string, timestamp string, duration string, {LINEAGE}"),
        "users": (
            [("u1", "2023-01-01", "DK", "u.csv", T0), ("u2", "2023-01-01", None, "u.csv", T0), ("u1", "2023-01-01", "SE", "v.csv", T0 + dt.timedelta(days=1))],
            f"user_id string, signup_date string, country string, {LINEAGE}",
        ),
        "episodes": (
            [("e1", "p", "one", "2023-01-01", "9", "e.csv", T0), ("e2", "p", None, "2023-01-01", "9", "e.csv", T0)],
            f"episode_id string, podcast_id string, title string, release_date string, duration_seconds string, {LINEAGE}",
        ),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def joined_rows(df) -> str:
    """What the plan's attribute join reads on its left side."""
    lines = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return lines[next(i for i, line in enumerate(lines) if "Join LeftOuter" in line) + 1]


def test_titles_join_daily_counts(spark, folder):
    daily = queries.gold_episode_daily(spark, folder)
    assert ":- Aggregate [episode_id" in joined_rows(daily)
    assert counted(daily.collect()) == counted(gold.episode_daily(queries.silver_events(spark, folder)).collect())


@pytest.mark.parametrize("query, exact", [(queries.gold_user_engagement, False), (queries.gold_user_engagement_exact, True)])
def test_countries_join_listener_summaries(spark, folder, query, exact):
    summary = query(spark, folder)
    assert ":- Aggregate [user_id" in joined_rows(summary) and "event_type" not in joined_rows(summary).split("]")[0]
    assert counted(summary.collect()) == counted(gold.user_engagement(queries.silver_events(spark, folder), exact).collect())
