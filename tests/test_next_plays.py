"""Retention and next plays on small made-up listens."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from eventmart.plans.retention import episode_retention_curve
from eventmart.plans.transitions import next_episode_transitions

T0 = dt.datetime(2024, 1, 1)


def test_next_plays_equal_a_pass_over_each_account(spark):
    dice = random.Random(4)
    # "shared" has many plays in each minute, others are seldom within a day of each other.
    plays = {("shared", f"e{dice.randrange(4)}", T0 + dt.timedelta(seconds=dice.randrange(900))) for _ in range(500)}
    plays |= {(f"u{dice.randrange(9)}", f"e{dice.randrange(4)}", T0 + dt.timedelta(hours=dice.randrange(900))) for _ in range(300)}
    plays |= {("edge", "e1", T0), ("edge", "e2", T0 + dt.timedelta(days=1)), ("edge", "e3", T0 + dt.timedelta(days=2, microseconds=1))}
    rows = [("play", *p) for p in plays] + [("pause", "edge", "e9", T0 + dt.timedelta(hours=1))]
    moves, users = Counter(), {}
    for user in {p[0] for p in plays}:
        mine = sorted((at, episode) for u, episode, at in plays if u == user)
        for (at, episode), (later, following) in zip(mine, mine[1:]):
            if episode != following and later - at <= dt.timedelta(days=1):
                moves[episode, following] += 1
                users.setdefault((episode, following), set()).add(user)
    silver = spark.createDataFrame(rows, "event_type string, user_id string, episode_id string, event_ts timestamp")
    got = next_episode_transitions(silver).collect()
    assert {(r.episode_id, r.next_episode_id): (r.transitions, r.listeners) for r in got} == {
        pair: (n, len(users[pair])) for pair, n in moves.items()
    }
    for episode in {r.episode_id for r in got}:
        assert abs(sum(r.share for r in got if r.episode_id == episode) - 1) < 1e-9
    assert next_episode_transitions(silver.where("false")).count() == 0


def test_retention_counts_each_listener_by_the_furthest_listen(spark):
    rows = [
        ("play", "a", "e", 29, 100), ("complete", "a", "e", 30, 100), ("pause", "a", "e", 90, 100),
        ("play", "b", "e", 500, 100), ("play", "c", "e", 0, 100), ("play", "d", "e", None, 100),
        ("play", "a", "no length", 5, None), ("play", "a", "zero", 5, 0), ("play", "a", "odd", 2, 7),
    ]
    silver = spark.createDataFrame(
        rows, "event_type string, user_id string, episode_id string, duration int, episode_duration_seconds int"
    )
    got = {(r.episode_id, r.reached_percent): (r.listeners, r.share) for r in episode_retention_curve(silver).collect()}
    assert len(got) == 20
    assert [got["e", p][0] for p in range(10, 101, 10)] == [2, 2, 2, 1, 1, 1, 1, 1, 1, 1]
    assert got["e", 10][1] == 2 / 3
    assert [got["odd", p][0] for p in (20, 30)] == [1, 0]
