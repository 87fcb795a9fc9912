"""Keep one row per key, chosen by an explicit, deterministic order.

The survivor is found with ``min`` over a struct whose leading fields encode the
order and whose trailing fields carry the values to keep. ``min`` is an ordinary
aggregate, so Spark combines rows map-side before the shuffle: however many
copies one key has (a redelivered file, a shared account), each map task sends at
most one row per key, and no task ever holds a whole hot key. A ``row_number``
window would instead move every copy of a key into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_survivors(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    carry: Sequence[str],
) -> DataFrame:
    """One row per distinct ``keys``: the row that sorts first by ``order``.

    ``order`` terms sort ascending and must not be NULL where ties matter; build
    them with ``eventmart.functions.nulls_last`` and ``latest_first``. Rows equal
    in every order term are equal in what they carry, or the order is incomplete.
    Returns ``keys`` followed by ``carry``.
    """
    packed = F.struct(
        *[term.alias(f"_order{i}") for i, term in enumerate(order)],
        *[F.col(c).alias(c) for c in carry],
    )
    picked = df.groupBy(*keys).agg(F.min(packed).alias("_survivor"))
    return picked.select(*keys, *[F.col(f"_survivor.{c}").alias(c) for c in carry])
