"""Business answers over the marts and the wide event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.functions import is_listen
from eventmart.operators.ranking import top_k, top_k_per_group


def top_episodes(episode_daily: DataFrame, lookback_days: int = 7, k: int = 10) -> DataFrame:
    """Top k episodes by completions over a trailing window of dates.

    The window is anchored on the latest date in the mart, not on today, and
    spans anchor - lookback_days through anchor, both ends included. The anchor
    stays a scalar subquery in the plan, so the date filter can prune
    partitions of a stored mart. Ties break on episode id, then title.
    """
    anchor = episode_daily.agg(F.date_sub(F.max("event_date"), lookback_days)).scalar()
    recent = episode_daily.where(F.col("event_date") >= anchor)
    totals = recent.groupBy("episode_id", "episode_title").agg(
        F.sum("complete_count").cast("bigint").alias("total_completions"),
        F.sum("play_count").cast("bigint").alias("total_plays"),
    )
    return top_k(
        totals,
        [F.desc("total_completions"), F.asc("episode_id"), F.asc_nulls_last("episode_title")],
        k,
    )


def country_ranking(country_ltr: DataFrame, min_completions: int = 1) -> DataFrame:
    """Countries by mean listen-through rate as a percentage rounded to 2 places.

    Rounding is half away from zero on the value's shortest decimal form. The
    NULL country (listeners missing from the users feed) keeps its own row.
    """
    return (
        country_ltr.where(F.col("completions") >= min_completions)
        .select(
            "country",
            F.round(F.col("avg_listen_through_rate") * 100, 2).alias("avg_ltr_percentage"),
            F.col("completions").alias("total_completed_episodes"),
        )
        .orderBy(F.desc("avg_ltr_percentage"), F.asc_nulls_last("country"))
    )


def super_listener_days(silver: DataFrame, min_episodes: int = 3) -> DataFrame:
    """User-days with plays or completes of at least ``min_episodes`` distinct episodes."""
    return (
        silver.where(is_listen("event_type"))
        .groupBy("user_id", "event_date")
        .agg(F.count_distinct("episode_id").alias("distinct_episodes_listened"))
        .where(F.col("distinct_episodes_listened") >= min_episodes)
    )


def super_listeners_count(silver: DataFrame, min_episodes: int = 3) -> DataFrame:
    """One row: distinct users with at least one super-listener day (0 when none)."""
    return super_listener_days(silver, min_episodes).agg(
        F.count_distinct("user_id").alias("super_users_count")
    )


def super_listeners_by_country(silver: DataFrame, min_episodes: int = 3) -> DataFrame:
    """Per country: super listeners, listening users and their share."""
    supers = (
        super_listener_days(silver, min_episodes)
        .select("user_id")
        .distinct()
        .withColumn("is_super", F.lit(True))
    )
    listeners = silver.where(is_listen("event_type")).select("user_id", "country").distinct()
    return (
        listeners.join(supers, "user_id", "left")
        .groupBy("country")
        .agg(
            F.count_if(F.col("is_super").isNotNull()).alias("super_users"),
            F.count("*").alias("listening_users"),
        )
        .where(F.col("super_users") > 0)
        .withColumn("share", F.col("super_users") / F.col("listening_users"))
    )


def heavy_listeners(user_engagement_exact: DataFrame, k: int = 100) -> DataFrame:
    """The k users with the most listen events, ranked 1..k."""
    ranked = top_k(
        user_engagement_exact,
        [F.desc("listen_events"), F.asc("user_id"), F.asc_nulls_last("country")],
        k,
        rank_col="rank",
    )
    return ranked.select("rank", "user_id", "country", "listen_events", "distinct_episodes")


def top_episodes_per_day(episode_daily: DataFrame, k: int = 3) -> DataFrame:
    """For each date, the k episodes with the most completes, ranked."""
    ranked = top_k_per_group(
        episode_daily.where(F.col("complete_count") > 0),
        ["event_date"],
        [F.desc("complete_count"), F.asc("episode_id"), F.asc_nulls_last("episode_title")],
        k,
    )
    return ranked.select(
        "event_date", "rank", "episode_id", "episode_title", "complete_count", "play_count"
    )
