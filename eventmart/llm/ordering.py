"""Global order without a global sort: buckets of neighbouring keys.

``key_bounds`` picks existing keys that cut a column into ranges of about equal
row counts; ``bucket_of`` finds a row's range with a binary search inside the
scan. Rows then meet their neighbours after one shuffle on the bucket, and
per-bucket totals give global positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a NULL key, which sorts before every other.
NULL_KEY = -(2**63)

#: Buckets for each shuffle partition, so that hashing buckets to partitions evens out.
BUCKETS_PER_PARTITION = 4


def order_key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NULL_KEY))


def key_bounds(df: DataFrame, column: str) -> list[int]:
    """Ascending lower ends of the buckets, the smallest key first; empty for no rows.

    Every bound is a key of the table. Their number follows the session's shuffle
    partitions, not the data.
    """
    parts = BUCKETS_PER_PARTITION * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*(F.lit(i / parts) for i in range(parts)))
    row = df.select(order_key(column).alias("k")).agg(
        F.min("k").alias("least"),
        F.percentile_approx("k", shares, F.lit(20 * parts)).alias("cuts"),
    ).first()
    return [] if row.least is None else sorted({row.least, *row.cuts})


def bucket_of(key: Column, bounds: list[int]) -> Column:
    """Index of the last bound that is not above the key."""
    steps = [1 << i for i in reversed(range(max(1, len(bounds)).bit_length()))]
    cuts = F.array(*(F.lit(b).cast("long") for b in bounds or [NULL_KEY]))
    return F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda low, step: F.when(F.get(cuts, low + step - 1) <= key, low + step).otherwise(low),
    ) - 1
