"""How many listens are in progress at the same moment.

Starts and ends are first summed up per instant, then per slice of an hour. The sums of
the slices before one give the number of listens that it begins with, so each slice is
swept by itself and no task holds a busy day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SECOND = 1_000_000
SLICE = 3600 * SECOND


def _midnights(changes: DataFrame) -> DataFrame:
    """A change of zero at each midnight between the first and last change.

    A listen may last from one day into the next without any start or end on it.
    """
    day = lambda at: F.to_date(F.timestamp_micros(at))
    span = changes.agg(F.min("at").alias("first"), F.max("at").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence(day(F.col("first")), day(F.col("last")))).alias("day"))
    return days.select(F.unix_micros(F.col("day").cast("timestamp")).alias("at"), F.lit(0).cast("long").alias("change"))


def peak_concurrent_listens(silver: DataFrame) -> DataFrame:
    """Largest number of listens in progress on each date, and the earliest moment with it.

    A play with a positive duration is in progress from its time until that many
    seconds later, the end excluded. Listens past midnight count on both dates.
    """
    plays = silver.where((F.col("event_type") == "play") & (F.col("duration") > 0)).select(
        F.unix_micros("event_ts").alias("start"), F.col("duration").cast("long").alias("seconds")
    )
    edges = F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).cast("long").alias("change")),
        F.struct((F.col("start") + F.col("seconds") * SECOND).alias("at"), F.lit(-1).cast("long").alias("change")),
    ))
    changes = plays.select(edges.alias("edge")).groupBy("edge.at").agg(F.sum("edge.change").alias("change"))
    changes = changes.unionByName(_midnights(changes)).groupBy("at").agg(F.sum("change").alias("change"))
    sliced = changes.withColumn("slice", F.floor(F.col("at") / SLICE))

    # One row for each hour of the calendar.
    earlier = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy("slice").agg(F.sum("change").alias("total")).select(
        "slice", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before")
    )
    so_far = Window.partitionBy("slice").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    listens = sliced.withColumn("inside", F.sum("change").over(so_far)).join(F.broadcast(carried), "slice")
    best = F.max(F.struct((F.col("before") + F.col("inside")).alias("listens"), (-F.col("at")).alias("earliest")))
    return (
        listens.groupBy(F.to_date(F.timestamp_micros("at")).alias("event_date")).agg(best.alias("best"))
        .where(F.col("best.listens") > 0)
        .select("event_date", F.col("best.listens").alias("peak_listens"), F.timestamp_micros(-F.col("best.earliest")).alias("peak_at"))
    )
