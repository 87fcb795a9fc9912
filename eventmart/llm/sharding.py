"""Contiguous shards of near-equal byte size from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.ordering import bucket_of, key_bounds, order_key


def contiguous_shards(rows: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard).

    Rows keep the order of ``key``; a row belongs to the shard in whose equal share
    of all bytes its middle byte falls, so shard sizes differ by about one row.
    Totals of key ranges are summed first; each range then only needs its own rows
    and the totals before it. Pass narrow rows: all columns are shuffled once.

    NULL keys come first, repeated keys are ordered by size and the remaining
    columns, a NULL size counts as 0, and an empty table gives no rows. Sizes must
    not be negative. Input columns named ``shard`` or ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    bounds = key_bounds(rows, key)
    size_ = F.coalesce(F.col(size).cast("long"), F.lit(0))
    ranged = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"),
        order_key(key).alias("k"),
        size_.alias("size"),
        bucket_of(order_key(key), bounds).alias("bucket"),
    )
    # One row for each bucket: bounded by the number of shuffle partitions.
    totals = ranged.groupBy("bucket").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "bucket",
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    inside = Window.partitionBy("bucket").orderBy("k", "size", "row")
    placed = (
        ranged.withColumn("end", F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("nth", F.row_number().over(inside))
        .join(F.broadcast(offsets), "bucket")
        .withColumn("middle", F.col("bytes_before") + F.col("end") - F.expr("size div 2"))
        .withColumn("position", F.col("rows_before") + F.col("nth") - 1)
        .withColumn("target", F.greatest(F.lit(1.0), F.col("all_bytes") / F.lit(shards)))
        .withColumn("shard", F.least(F.lit(shards - 1), F.floor(F.col("middle") / F.col("target"))).cast("int"))
        .select("row", "shard", "position")
    )
    firsts = placed.groupBy("shard").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "row.*", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
