"""The custom operators against plain Python versions on random input."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from eventmart.operators.survivors import keep_survivors
from eventmart.functions import nulls_last


def python_sessions(events, gap):
    by_user = {}
    for user, ts, item in events:
        by_user.setdefault(user, []).append((ts, item))
    out = set()
    for user, rows in by_user.items():
        rows.sort()
        start = prev = None
        items, n = set(), 0
        for ts, item in rows:
            if prev is None or (ts - prev).total_seconds() > gap:
                if prev is not None:
                    out.add((user, start, prev, n, len(items)))
                start, items, n = ts, set(), 0
            n += 1
            items.add(item)
            prev = ts
        out.add((user, start, prev, n, len(items)))
    return out


def test_survivor_is_first_by_order_and_combines_before_the_shuffle(spark):
    rng = random.Random(7)
    rows = [(rng.choice("kkkkxyz"), rng.choice([None, 1, 2, 3]), rng.choice(["p", "q", None])) for _ in range(300)]
    df = spark.createDataFrame(rows, "k string, v int, w string")
    picked = keep_survivors(df, ["k"], [*nulls_last("v"), *nulls_last("w")], ["v", "w"])
    want = {}
    for k, v, w in rows:
        key = (v is None, v if v is not None else 0, w is None, w or "")
        if k not in want or key < want[k][0]:
            want[k] = (key, (v, w))
    assert {r.k: (r.v, r.w) for r in picked.collect()} == {k: val for k, (_, val) in want.items()}
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "partial_min" in plan
    assert plan.index("partial_min") > plan.index("Exchange")


def test_survivor_of_a_union_is_the_survivor_of_survivors(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), rng.randint(0, 9), rng.choice(["x", "y"])) for _ in range(200)]
    df = spark.createDataFrame(rows, "k string, v int, w string")

    def order():
        return [*nulls_last("v"), *nulls_last("w")]

    left, right = df.where(F.col("v") < 5), df.where(F.col("v") >= 5)
    staged = keep_survivors(left, ["k"], order(), ["v", "w"]).unionByName(right)
    a = keep_survivors(staged, ["k"], order(), ["v", "w"]).collect()
    b = keep_survivors(df, ["k"], order(), ["v", "w"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
