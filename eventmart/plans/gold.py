"""Silver to gold: the three marts, rebuilt in full from the wide event table.

Each mart is one ``groupBy().agg()``; Spark aggregates partially before the
shuffle, so a hot episode or a shared account costs one partial row per task.
Only the columns a mart needs are read from silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import is_listen, ratio
from eventmart.operators.joins import left_join_dimension

# Relative standard deviation of the distinct-episode estimate in the user
# engagement mart (Spark's default precision for approximate distinct counts).
DISTINCT_EPISODES_RSD = 0.05


def episode_daily(silver: DataFrame) -> DataFrame:
    """Per episode, title and day: plays, completes and mean reported duration.

    A NULL title (unknown episode) is a group of its own; days with only pause
    or seek events appear with zero counts. The mean skips NULL durations.
    """
    return _daily(silver, "episode_id", "episode_title", "event_date")


def episode_daily_of_events(events: DataFrame, episodes: DataFrame, episodes_bound: int | None = None) -> DataFrame:
    """``episode_daily`` from deduplicated events that have no titles yet.

    An episode has one title, so titles join the daily counts and not the events: a large
    catalogue then moves one row per episode and day, and no task gets all events of an episode.
    """
    daily = _daily(events, "episode_id", "event_date")
    titled = left_join_dimension(daily, episodes.select("episode_id", "episode_title"), "episode_id", episodes_bound)
    return titled.select("episode_id", "episode_title", "event_date", *daily.columns[2:])


def _daily(events: DataFrame, *keys: str) -> DataFrame:
    return events.groupBy(*keys).agg(
        F.count_if(F.col("event_type") == "play").alias("play_count"),
        F.count_if(F.col("event_type") == "complete").alias("complete_count"),
        F.avg("duration").alias("avg_duration_seconds"),
    )


def user_engagement(silver: DataFrame, exact: bool = False, rsd: float = DISTINCT_EPISODES_RSD) -> DataFrame:
    """Per user and country: listen events, mean event duration, distinct episodes.

    A play and a complete of one episode are two listen events. The distinct
    episode count is a HyperLogLog++ estimate unless ``exact`` is set.
    """
    return _engagement(silver, exact, rsd, "user_id", "country")


def user_engagement_of_events(
    events: DataFrame,
    users: DataFrame,
    users_bound: int | None = None,
    exact: bool = False,
    rsd: float = DISTINCT_EPISODES_RSD,
) -> DataFrame:
    """``user_engagement`` from deduplicated events that have no countries yet.

    A user has one country, so countries join the summaries and not the events.
    """
    summary = _engagement(events, exact, rsd, "user_id")
    placed = left_join_dimension(summary, users.select("user_id", "country"), "user_id", users_bound)
    return placed.select("user_id", "country", *summary.columns[1:])


def _engagement(events: DataFrame, exact: bool, rsd: float, *keys: str) -> DataFrame:
    distinct = (
        F.count_distinct("episode_id") if exact else F.approx_count_distinct("episode_id", rsd)
    )
    return events.groupBy(*keys).agg(
        F.count_if(is_listen("event_type")).alias("listen_events"),
        F.avg("duration").alias("avg_session_duration_seconds"),
        distinct.cast("bigint").alias("distinct_episodes"),
    )


def ltr_eligible(silver: DataFrame) -> DataFrame:
    """Completes with a known positive episode length and a reported duration,
    each with its uncapped listen-through ``rate``."""
    return silver.where(
        (F.col("event_type") == "complete")
        & (F.col("episode_duration_seconds") > 0)
        & F.col("duration").isNotNull()
    ).withColumn("rate", ratio("duration", "episode_duration_seconds"))


def country_ltr(silver: DataFrame) -> DataFrame:
    """Per country: mean listen-through rate of eligible completes, and their count.

    Unknown users form the NULL-country row; countries without eligible rows
    have no row.
    """
    return ltr_eligible(silver).groupBy("country").agg(
        F.avg("rate").alias("avg_listen_through_rate"),
        F.count("*").alias("completions"),
    )
