"""Learned reports read the events once, however many steps use them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventmart.plans import  quality

# Made-up plays and completions of 40 listeners on 60 days.
DICE = random.Random(7)
ROWS = [
    (f"user_{u}", f"ep_{DICE.randrange(9)}", f"show_{DICE.randrange(4)}", DICE.choice(["play", "complete"]), at, at.date(), 600)
    for u in range(40)
    for at in (dt.datetime(2024, 2, 1) + dt.timedelta(days=DICE.randrange(60 if u % 2 else 45), hours=DICE.randrange(24)) for _ in range(15))
]
COLUMNS = (
    "user_id string, episode_id string, podcast_id string, event_type string, event_ts timestamp, event_date date, "
    "episode_duration_seconds int"
)


def test_profile_groups_each_column_by_itself(spark, capsys):
    rows = spark.createDataFrame([("a", None), ("a", 2), (None, 10), ("b", 2)], "name string, size int")
    profile = quality.column_profile(rows)
    assert sorted(map(tuple, profile.collect())) == [("name", 4, 1, "a", "b", 2), ("size", 4, 1, "2", "10", 2)]
    assert [tuple(r) for r in quality.column_profile(rows.where("false")).collect()] == [
        ("name", 0, 0, None, None, 0), ("size", 0, 0, None, None, 0)
    ]
    profile.explain()
    assert "Expand" not in capsys.readouterr().out  # no copy of every row for every column
