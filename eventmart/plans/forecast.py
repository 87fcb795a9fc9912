"""Daily plays forecast per show with weekly seasonality.

For each show the forecast for a future date is ``level * weekday_factor``:

* ``level`` is the mean daily plays over the ``level_days`` dates ending at the
  anchor (the latest event date in the data), days without plays counting 0;
* ``weekday_factor`` is the mean plays on that weekday over the
  ``season_weeks`` weeks ending at the anchor, divided by the mean over all
  those days (1 when the show had no plays in that span).

Every step is an aggregation over a per-show calendar grid whose size is
shows x (7 x season_weeks) days, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def daily_plays_forecast(
    silver: DataFrame, horizon_days: int = 14, level_days: int = 28, season_weeks: int = 8
) -> DataFrame:
    """Per show and future date: the forecast number of plays."""
    plays = silver.where((F.col("event_type") == "play") & F.col("podcast_id").isNotNull())
    anchor = silver.agg(F.max("event_date")).scalar()
    span = 7 * season_weeks
    daily = plays.where(F.col("event_date") > F.date_sub(anchor, span)).groupBy(
        "podcast_id", "event_date"
    ).agg(F.count("*").alias("plays"))
    shows = plays.select("podcast_id").distinct()
    grid = shows.select(
        "podcast_id",
        F.explode(F.sequence(F.date_sub(anchor, span - 1), anchor)).alias("event_date"),
    )
    filled = grid.join(daily, ["podcast_id", "event_date"], "left").select(
        "podcast_id",
        "event_date",
        F.coalesce("plays", F.lit(0)).alias("plays"),
        F.weekday("event_date").alias("dow"),
    )
    recent = F.col("event_date") > F.date_sub(anchor, level_days)
    level = filled.groupBy("podcast_id").agg(
        F.avg(F.when(recent, F.col("plays"))).alias("level"),
        F.avg("plays").alias("season_mean"),
    )
    by_dow = filled.groupBy("podcast_id", "dow").agg(F.avg("plays").alias("dow_mean"))
    factors = by_dow.join(level, "podcast_id").select(
        "podcast_id",
        "dow",
        "level",
        F.when(F.col("season_mean") > 0, F.col("dow_mean") / F.col("season_mean"))
        .otherwise(1.0)
        .alias("factor"),
    )
    future = shows.select(
        "podcast_id",
        F.explode(F.sequence(F.date_add(anchor, 1), F.date_add(anchor, horizon_days))).alias(
            "forecast_date"
        ),
    ).withColumn("dow", F.weekday("forecast_date"))
    return future.join(factors, ["podcast_id", "dow"]).select(
        "podcast_id",
        "forecast_date",
        (F.col("dow") + 1).alias("day_of_week"),
        (F.col("level") * F.col("factor")).alias("plays_forecast"),
    )
