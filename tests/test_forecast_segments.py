"""Forecast against a plain Python computation; segments for stability and coverage."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventmart import queries
from eventmart.plans import forecast


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_forecast_matches_brute_force(spark, folder):
    s = queries.silver_events(spark, folder)
    got = {(r.podcast_id, r.forecast_date): r.plays_forecast for r in forecast.daily_plays_forecast(s).collect()}
    anchor = s.agg(F.max("event_date")).collect()[0][0]
    counts = defaultdict(int)
    shows = set()
    for r in s.where((F.col("event_type") == "play") & F.col("podcast_id").isNotNull()).select(
        "podcast_id", "event_date"
    ).collect():
        shows.add(r.podcast_id)
        counts[(r.podcast_id, r.event_date)] += 1
    days = [anchor - dt.timedelta(days=i) for i in range(56)]
    want = {}
    for show in shows:
        series = {d: counts.get((show, d), 0) for d in days}
        level = sum(series[d] for d in days[:28]) / 28
        mean = sum(series.values()) / 56
        for h in range(1, 15):
            f = anchor + dt.timedelta(days=h)
            same = [series[d] for d in days if d.weekday() == f.weekday()]
            factor = (sum(same) / len(same)) / mean if mean > 0 else 1.0
            want[(show, f)] = level * factor
    assert got.keys() == want.keys()
    for key, value in want.items():
        assert got[key] == pytest.approx(value, rel=1e-9, abs=1e-9)


def test_churn_scores_every_active_listener_and_beats_chance(spark, folder):
    from eventmart.plans import churn

    s = queries.silver_events(spark, folder)
    result = churn.listener_churn_risk(s)
    rows = result.scored.collect()
    anchor = s.agg(F.max("event_date")).collect()[0][0]
    active = {
        r.user_id
        for r in s.where(F.col("event_date") > F.date_sub(F.lit(anchor), 28)).select("user_id").distinct().collect()
    }
    assert sorted(r.user_id for r in rows) == sorted(active)
    assert all(0.0 <= r.churn_risk <= 1.0 for r in rows)
    assert result.holdout_auc > 0.5
