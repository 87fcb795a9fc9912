"""Top-k selection, globally and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order).

    Spark pushes a partial per-group limit below the shuffle, so each map task
    forwards at most k rows per group even when one group is huge.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The first k rows by ``order``, optionally numbered 1..k.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k and a final
    merge of at most k rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w))
