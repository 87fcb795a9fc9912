"""How far into an episode its listeners get."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import is_listen

TENTHS = range(1, 11)


def episode_retention_curve(silver: DataFrame) -> DataFrame:
    """Ten rows for each episode: listeners who reached 10, 20 to 100 percent of its length.

    A listener's reach is the largest duration among their plays and completions; pauses
    and seeks report a position, not listening. Rows without a duration and episodes without
    a positive length are left out. Reach and length are compared as whole numbers.

    Rows are first folded to one for each listener and episode, then counted for each episode;
    both steps aggregate before their shuffle, so a popular episode isn't held by one task.
    """
    length = F.col("episode_duration_seconds")
    reach = (
        silver.where(is_listen("event_type") & F.col("duration").isNotNull() & (length > 0))
        .groupBy("episode_id", "user_id")
        .agg((F.max("duration").cast("long") * 10).alias("reach"), F.max(length).cast("long").alias("length"))
    )
    counts = reach.groupBy("episode_id").agg(
        F.count("*").alias("all_listeners"),
        F.array(*(F.count_if(F.col("reach") >= F.col("length") * t) for t in TENTHS)).alias("reached"),
    )
    return counts.select("episode_id", "all_listeners", F.posexplode("reached").alias("tenth", "listeners")).select(
        "episode_id", ((F.col("tenth") + 1) * 10).alias("reached_percent"), "listeners",
        (F.col("listeners") / F.col("all_listeners")).alias("share"),
    )
