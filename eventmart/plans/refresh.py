"""End-to-end full refresh: files or bronze feeds to silver, quarantine, marts and answers.

Every table is rebuilt in full and replaced, so a rerun over the same input
gives the same tables and never accumulates rows. Marts read the silver table
as written (not the in-memory plan), which cuts lineage between layers and
lets date filters prune partitions.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.plans import gold, reports, silver
from eventmart.session import use_utc
from eventmart.sources import landing
from eventmart.sources.tables import (
    Bronze,
    Warehouse,
    create_declared_tables,
    read_table,
    replace_table,
)

log = logging.getLogger("eventmart.refresh")

WRITTEN_TABLES = (
    "silver_events",
    "silver_events_rejected",
    "gold_episode_daily",
    "gold_user_engagement",
    "gold_country_ltr",
)


@dataclass(frozen=True)
class Answers:
    """The three business answers of a refresh, as lazy DataFrames."""

    top_episodes: DataFrame
    country_ranking: DataFrame
    super_listeners: DataFrame


def build_silver_layer(spark: SparkSession, bronze: Bronze, wh: Warehouse) -> None:
    """Write the quarantine and the date-partitioned silver table."""
    replace_table(silver.quarantine(bronze.events), wh, "silver_events_rejected")
    replace_table(silver.build_silver(bronze.events, bronze.users, bronze.episodes), wh, "silver_events")


def build_gold_layer(spark: SparkSession, wh: Warehouse) -> None:
    """Write the three marts from the stored silver table."""
    s = read_table(spark, wh, "silver_events")
    replace_table(gold.episode_daily(s), wh, "gold_episode_daily")
    replace_table(gold.user_engagement(s), wh, "gold_user_engagement")
    replace_table(gold.country_ltr(s), wh, "gold_country_ltr")


def business_answers(spark: SparkSession, wh: Warehouse) -> Answers:
    """Top episodes, country ranking and super-listener count from stored tables."""
    return Answers(
        top_episodes=reports.top_episodes(read_table(spark, wh, "gold_episode_daily")),
        country_ranking=reports.country_ranking(read_table(spark, wh, "gold_country_ltr")),
        super_listeners=reports.super_listeners_count(read_table(spark, wh, "silver_events")),
    )


def table_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """One row per written table with its row count."""
    parts = [
        read_table(spark, wh, t).agg(F.count("*").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in WRITTEN_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def full_refresh(spark: SparkSession, bronze: Bronze, wh: Warehouse) -> tuple[DataFrame, Answers]:
    """Run the whole refresh; returns table row counts and the business answers.

    The answers are small by construction (k episodes, one row per country,
    one count) and are computed and logged before returning.
    """
    use_utc(spark)
    try:
        create_declared_tables(spark, wh)
        log.info("building silver under %s", wh.root)
        build_silver_layer(spark, bronze, wh)
        log.info("building gold marts")
        build_gold_layer(spark, wh)
        answers = business_answers(spark, wh)
        for name in ("top_episodes", "country_ranking", "super_listeners"):
            rows = getattr(answers, name).collect()
            log.info("%s: %d rows; first %s", name, len(rows), rows[:1])
        return table_counts(spark, wh), answers
    except Exception:
        log.exception("full refresh failed")
        raise


def land_files(spark: SparkSession, users: str, episodes: str, events: str, wh: Warehouse) -> Bronze:
    """Land the files of three folders as the bronze tables, all at one instant.

    Every CSV file binds its columns by its own header. The tables are replaced, so landing
    the same files again adds no rows.
    """
    use_utc(spark)
    instant = F.lit(dt.datetime.now(dt.UTC).replace(tzinfo=None)).cast("timestamp_ntz").cast("timestamp")
    create_declared_tables(spark, wh)
    replace_table(landing.read_csv_files(spark, users, landing.USER_COLUMNS, instant), wh, "bronze_users")
    replace_table(landing.read_csv_files(spark, episodes, landing.EPISODE_COLUMNS, instant), wh, "bronze_episodes")
    replace_table(landing.read_json_files(spark, events, instant), wh, "bronze_events")
    return Bronze(*(read_table(spark, wh, t) for t in ("bronze_events", "bronze_users", "bronze_episodes")))


def refresh_from_files(
    spark: SparkSession, users: str, episodes: str, events: str, wh: Warehouse
) -> tuple[DataFrame, Answers]:
    """The whole run, from the files of three folders to marts and business answers."""
    return full_refresh(spark, land_files(spark, users, episodes, events, wh), wh)
