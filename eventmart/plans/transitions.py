"""What listeners play next.

A shared account may hold a large part of all plays, so no task orders the whole history of
one account. Each minute is ordered by itself. Only its first and last play are then ordered
over the account's history: at most two rows for each minute of the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 60
DAY_SECONDS = 86_400


def following_plays(silver: DataFrame) -> DataFrame:
    """``user_id``, ``play`` and ``next_play`` (both ``event_ts``, ``episode_id``) of every play.

    ``next_play`` is the same user's very next one, NULL for the last. Plays at one moment
    are in the order of their episode ids.
    """
    plays = silver.where(F.col("event_type") == "play").select(
        "user_id", F.struct("event_ts", "episode_id").alias("play"),
        F.floor(F.unix_seconds("event_ts") / SLICE_SECONDS).alias("slice"),
    )
    inside = Window.partitionBy("user_id", "slice").orderBy("play")
    sliced = plays.select(
        "*", F.lag("play").over(inside).alias("earlier"), F.lead("play").over(inside).alias("later")
    )
    # First and last plays of all slices share the slice NULL; the others stay where they are.
    edge = F.col("earlier").isNull() | F.col("later").isNull()
    across = Window.partitionBy("user_id", F.when(~edge, F.col("slice"))).orderBy("play")
    return sliced.select("user_id", "play", F.coalesce("later", F.lead("play").over(across)).alias("next_play"))


def next_episode_transitions(silver: DataFrame, max_gap_seconds: int = DAY_SECONDS) -> DataFrame:
    """How often a play of one episode is followed by a play of another.

    The next play must start at most ``max_gap_seconds`` later. A replay of the same episode
    isn't counted and isn't skipped over: of A, A, B only the second A leads to B. ``share``
    is the part of all transitions from ``episode_id``.
    """
    gap = F.unix_micros("next_play.event_ts") - F.unix_micros("play.event_ts")
    moves = following_plays(silver).where(
        (F.col("play.episode_id") != F.col("next_play.episode_id")) & (gap <= max_gap_seconds * 1_000_000)
    ).select("user_id", "play.episode_id", F.col("next_play.episode_id").alias("next_episode_id"))
    pairs = (
        moves.groupBy("episode_id", "next_episode_id", "user_id").agg(F.count("*").alias("n"))
        .groupBy("episode_id", "next_episode_id").agg(F.sum("n").alias("transitions"), F.count("*").alias("listeners"))
    )
    # One row for each next episode, so a window holds no more than the catalogue.
    total = F.sum("transitions").over(Window.partitionBy("episode_id"))
    return pairs.withColumn("share", F.col("transitions") / total)
