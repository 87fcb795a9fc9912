"""The row kept of each event key, and how Spark finds it. All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from eventmart.plans import silver
from eventmart.sources.tables import read_bronze

TIMES = [dt.datetime(1969, 12, 31, 23, 59, 59, 999_999), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 1), None]
DURATIONS = [-(2**31), -1, 0, 5, 2**31 - 1, None]
SCHEMA = (
    "user_id string, episode_id string, event_type string, event_ts timestamp, event_date date, duration int, "
    "_ingest_ts timestamp, _source_file string"
)


@pytest.mark.parametrize("keep, sign", [(silver.dedup_events, -1), (silver.first_arrivals, 1)], ids=["latest", "first"])
def test_survivor_by_landing_then_duration_then_file(spark, keep, sign):
    dice, at = random.Random(3), dt.datetime(2024, 1, 2, 8)
    landings = [*itertools.product(DURATIONS, TIMES, ["a", "b", None])]
    rows = [(f"u{i}", "e", "play", at, at.date(), *landing) for i in range(200) for landing in dice.sample(landings, 1 + i % 4)]

    def place(row):
        duration, landed, file = row[5:]
        micros = landed and (landed - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
        return landed is None, sign * (micros or 0), duration is None, duration or 0, file is None, file or ""

    want = {min(group, key=place) for _, group in ((k, list(g)) for k, g in itertools.groupby(rows, key=lambda r: r[0]))}
    got = keep(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_events_are_deduplicated_without_sorting_where_no_file_is_read(spark, sf0001):
    events = silver.dedup_landed(read_bronze(spark, sf0001).events).select("episode_id", "duration")
    plan = events._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
