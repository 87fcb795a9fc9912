"""Fact-to-dimension joins that broadcast only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Dimensions with at most this many rows are shipped to every task. One
# conformed user or episode row is well under 1 KB, so the limit keeps a
# broadcast below a few hundred MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def row_bound(df: DataFrame) -> int:
    """An upper bound on the rows a dimension derived from ``df`` can have.

    Conforming a feed only filters and deduplicates, so the landed row count
    bounds the result. On Parquet the count comes from file footers.
    """
    return df.count()


def left_join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    bound_rows: int | None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left equi-join ``facts`` to a dimension with one row per ``key``.

    Facts never gain or lose rows. The dimension is broadcast only when
    ``bound_rows`` proves it small; otherwise both sides shuffle on the key and
    adaptive execution splits skewed keys (a shared account, a viral episode) on
    the fact side.
    """
    small = bound_rows is not None and bound_rows <= max_broadcast_rows
    side = F.broadcast(dim) if small else dim
    return facts.join(side, on=key, how="left")
