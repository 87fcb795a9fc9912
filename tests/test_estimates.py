"""Estimating jobs checked against exact answers within their stated error."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F
from eventmart import queries


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_approx_listeners_within_error(spark, folder):
    got = queries.approx_episode_daily_listeners(spark, folder)
    exact = (
        queries.silver_events(spark, folder)
        .where(F.col("event_type").isin("play", "complete"))
        .groupBy("episode_id", "event_date")
        .agg(F.count("*").alias("n"), F.count_distinct("user_id").alias("users"))
    )
    joined = exact.join(got, ["episode_id", "event_date"], "full_outer").collect()
    for r in joined:
        assert r.n is not None and r.listens is not None
        assert r.n == r.listens
        assert abs(r.listeners_estimate - r.users) <= max(2, 0.1 * r.users)


def test_ltr_percentiles_rank_error(spark, folder):
    got = {r.country: r for r in queries.ltr_percentiles_by_country(spark, folder).collect()}
    rates = (
        queries.silver_events(spark, folder)
        .where(
            (F.col("event_type") == "complete")
            & (F.col("episode_duration_seconds") > 0)
            & F.col("duration").isNotNull()
        )
        .groupBy("country")
        .agg(F.sort_array(F.collect_list(F.col("duration") / F.col("episode_duration_seconds"))).alias("r"))
        .collect()
    )
    assert {r.country for r in rates} == set(got)
    for row in rates:
        rs, n = row.r, len(row.r)
        g = got[row.country]
        assert g.completions == n
        for q, v in ((0.1, g.p10), (0.5, g.p50), (0.9, g.p90)):
            ranks = [i + 1 for i, x in enumerate(rs) if x == v]
            assert ranks, (row.country, q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_heavy_hitters_cover_true_top(spark, folder):
    got = queries.heavy_hitter_episodes_approx(spark, folder).collect()
    plays = (
        queries.silver_events(spark, folder)
        .where(F.col("event_type") == "play")
        .groupBy("episode_id")
        .count()
        .collect()
    )
    exact = {r.episode_id: r["count"] for r in plays}
    total = sum(exact.values())
    assert len(got) <= 20
    for r in got:
        assert abs(r.plays_estimate - exact[r.episode_id]) <= 0.001 * total
    kth = sorted(exact.values(), reverse=True)[min(20, len(exact)) - 1]
    must = {e for e, c in exact.items() if c > kth + 0.002 * total}
    assert must <= {r.episode_id for r in got}
    order = [(-r.plays_estimate, r.episode_id) for r in got]
    assert order == sorted(order)


def test_sample_is_reproducible_and_sized(spark, folder):
    a = queries.sampled_event_audit(spark, folder)
    rows_a = sorted(map(tuple, a.collect()))
    rows_b = sorted(map(tuple, queries.sampled_event_audit(spark, folder).collect()))
    assert rows_a == rows_b
    keys = [(r[0], r[1], r[2], r[3]) for r in rows_a]
    assert len(keys) == len(set(keys))
    counts = {
        r.event_type: r["count"]
        for r in queries.silver_events(spark, folder).groupBy("event_type").count().collect()
    }
    kept = {}
    for r in rows_a:
        kept[r[2]] = kept.get(r[2], 0) + 1
    for t, n in counts.items():
        assert abs(kept.get(t, 0) - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1
