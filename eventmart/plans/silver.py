"""Bronze to silver: validate, quarantine, type, deduplicate and enrich events.

The functions here are pure ``DataFrame -> DataFrame`` steps; ``write_silver``
and ``write_quarantine`` are the only ones that touch storage.

Semantics:

* A landed event is valid when user_id and episode_id are not NULL (an empty id
  is an id), event_type is exactly play, pause, seek or complete, and timestamp
  is exactly ``yyyy-MM-ddTHH:mm:ss`` naming a real UTC instant.
* Every invalid row goes to the quarantine with the list of rules it broke;
  landed rows = quarantined rows + valid rows, always.
* Valid rows sharing (user_id, episode_id, event_type, event_ts) collapse to
  one survivor: the latest landing, then the smallest duration (NULL last), then
  the smallest source file.
* Survivors take user and episode attributes from the conformed dimensions by
  exact id; unknown ids give NULLs and no row is added or dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import (
    is_valid_type,
    latest_first,
    nulls_last,
    parse_date,
    parse_event_time,
    parse_int,
    reject_reasons,
)
from eventmart.functions.rules import EVENT_TIME_SHAPE
from eventmart.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, left_join_dimension, row_bound
from eventmart.operators.survivors import keep_survivors

EVENT_KEY = ("user_id", "episode_id", "event_type", "event_ts")

SILVER_COLUMNS = (
    "user_id",
    "episode_id",
    "podcast_id",
    "event_type",
    "event_ts",
    "event_date",
    "duration",
    "country",
    "signup_date",
    "episode_title",
    "release_date",
    "episode_duration_seconds",
    "_ingest_ts",
    "_source_file",
)

QUARANTINE_COLUMNS = (
    "event_type",
    "user_id",
    "episode_id",
    "timestamp",
    "duration",
    "event_ts",
    "_ingest_ts",
    "_source_file",
    "reject_reasons",
)

DEDUPED_COLUMNS = (
    "user_id",
    "episode_id",
    "event_type",
    "event_ts",
    "event_date",
    "duration",
    "_ingest_ts",
    "_source_file",
)


def parse_events(bronze_events: DataFrame) -> DataFrame:
    """Add the parsed ``event_ts`` and the ``reject_reasons`` array to landed events."""
    return bronze_events.withColumn("event_ts", parse_event_time("timestamp")).withColumn(
        "reject_reasons", reject_reasons()
    )


def quarantine(bronze_events: DataFrame) -> DataFrame:
    """Every invalid landed event, with raw values, parsed time, lineage and reasons.

    Repeated invalid rows are all kept; nothing is deduplicated.
    """
    parsed = parse_events(bronze_events)
    return parsed.where(F.size("reject_reasons") > 0).select(
        "event_type",
        "user_id",
        "episode_id",
        "timestamp",
        F.col("duration").cast("string").alias("duration"),
        "event_ts",
        "_ingest_ts",
        "_source_file",
        "reject_reasons",
    )


def plausible_keys() -> Column:
    """Cheap necessary condition for validity, on the raw key columns only.

    Ids present, an exact event type, and a timestamp of the right shape; only
    the calendar check (30 February and the like) is left to parsing.
    """
    return (
        F.col("user_id").isNotNull()
        & F.col("episode_id").isNotNull()
        & is_valid_type("event_type")
        & F.coalesce(F.col("timestamp").rlike(EVENT_TIME_SHAPE), F.lit(False))
    )


def valid_events(bronze_events: DataFrame) -> DataFrame:
    """Valid landed events, typed but not yet deduplicated."""
    typed = bronze_events.where(plausible_keys()).select(
        "user_id",
        "episode_id",
        "event_type",
        parse_event_time("timestamp").alias("event_ts"),
        parse_int("duration").alias("duration"),
        "_ingest_ts",
        "_source_file",
    )
    return typed.where(F.col("event_ts").isNotNull()).select(
        "user_id",
        "episode_id",
        "event_type",
        "event_ts",
        F.to_date("event_ts").alias("event_date"),
        "duration",
        "_ingest_ts",
        "_source_file",
    )


#: More than the number of different durations, so that landing time and duration share one number.
DURATIONS = 2**33


def _one_per_key(valid: DataFrame, latest: bool) -> DataFrame:
    """One row per event key: the latest or the earliest landing, then the smallest
    duration (NULL last), then the smallest source file.

    Landing time and duration are folded as one number, so Spark aggregates by hash and
    has nothing to sort or spill before the shuffle. The source file is text and needs
    sorting; Catalyst drops it where no later step reads it.
    """
    landed = F.unix_micros("_ingest_ts")
    time = F.coalesce(landed if latest else -landed, F.lit(-(2**63))).cast("decimal(20,0)")
    small = F.coalesce(F.lit(2**31) - F.col("duration").cast("long"), F.lit(0))  # at least 1 unless NULL
    place = time * F.lit(DURATIONS).cast("decimal(10,0)") + small.cast("decimal(10,0)")
    picked = valid.withColumn("_place", place).groupBy(*EVENT_KEY).agg(
        F.max("_place").alias("_place"),
        (F.max if latest else F.min)("_ingest_ts").alias("_ingest_ts"),
        F.min(F.struct((-F.col("_place")).alias("place"), *[
            term.alias(f"file{i}") for i, term in enumerate(nulls_last("_source_file"))
        ]))["file1"].alias("_source_file"),
    )
    small = F.pmod("_place", F.lit(DURATIONS).cast("decimal(10,0)")).cast("long")
    return picked.select(
        *EVENT_KEY,
        F.to_date("event_ts").alias("event_date"),
        F.when(small > 0, F.lit(2**31) - small).cast("int").alias("duration"),
        "_ingest_ts",
        "_source_file",
    )


def dedup_events(valid: DataFrame) -> DataFrame:
    """One row per event key: latest landing, then smallest duration, then source file."""
    return _one_per_key(valid, latest=True)


def typed_users(bronze_users: DataFrame) -> DataFrame:
    """Landed users with a non-NULL id, signup date typed, lineage kept."""
    return bronze_users.where(F.col("user_id").isNotNull()).select(
        "user_id",
        parse_date("signup_date").alias("signup_date"),
        "country",
        "_ingest_ts",
        "_source_file",
    )


def conform_users(typed: DataFrame) -> DataFrame:
    """Survivor per user id among typed rows, lineage kept (see ``dim_users``).

    The survivor of a union is the survivor of the survivors, so a stored
    dimension merges with a new drop by running this over both.
    """
    return keep_survivors(
        typed,
        keys=("user_id",),
        order=(
            *latest_first("_ingest_ts"),
            *nulls_last("signup_date"),
            *nulls_last("country"),
            *nulls_last("_source_file"),
        ),
        carry=("signup_date", "country", "_ingest_ts", "_source_file"),
    )


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per event key: the first to arrive (earliest landing, then
    smallest duration, then smallest source file)."""
    return _one_per_key(valid, latest=False)


def dedup_landed(bronze_events: DataFrame) -> DataFrame:
    """Valid, deduplicated events straight from landed rows.

    Times are parsed before the shuffle: a timestamp takes a third of its text.
    """
    return dedup_events(valid_events(bronze_events))


def dim_users(bronze_users: DataFrame) -> DataFrame:
    """One typed row per user id, the latest landing winning.

    Rows without an id are dropped; ids match as exact text. Ties on landing time
    go to the earliest signup date, then the smallest country, then the smallest
    source file (NULLs last throughout).
    """
    return conform_users(typed_users(bronze_users)).select("user_id", "signup_date", "country")


def typed_episodes(bronze_episodes: DataFrame) -> DataFrame:
    """Landed episodes with a non-NULL id, typed, lineage kept."""
    return bronze_episodes.where(F.col("episode_id").isNotNull()).select(
        "episode_id",
        "podcast_id",
        F.col("title").alias("episode_title"),
        parse_date("release_date").alias("release_date"),
        parse_int("duration_seconds").alias("episode_duration_seconds"),
        "_ingest_ts",
        "_source_file",
    )


def conform_episodes(typed: DataFrame) -> DataFrame:
    """Survivor per episode id among typed rows, lineage kept (see ``dim_episodes``)."""
    return keep_survivors(
        typed,
        keys=("episode_id",),
        order=(
            *latest_first("_ingest_ts"),
            *nulls_last("podcast_id"),
            *nulls_last("episode_title"),
            *nulls_last("release_date"),
            *nulls_last("episode_duration_seconds"),
            *nulls_last("_source_file"),
        ),
        carry=(
            "podcast_id",
            "episode_title",
            "release_date",
            "episode_duration_seconds",
            "_ingest_ts",
            "_source_file",
        ),
    )


def dim_episodes(bronze_episodes: DataFrame) -> DataFrame:
    """One typed row per episode id, the latest landing winning.

    ``title`` becomes ``episode_title`` unchanged; ``duration_seconds`` becomes
    the INT ``episode_duration_seconds`` when it is a whole number (0 and -1
    stay), else NULL. Ties on landing time go to the smallest podcast id, title,
    release date and length in turn (NULLs last), then the smallest source file.
    """
    return conform_episodes(typed_episodes(bronze_episodes)).select(
        "episode_id", "podcast_id", "episode_title", "release_date", "episode_duration_seconds"
    )


def enrich(
    events: DataFrame,
    users: DataFrame,
    episodes: DataFrame,
    users_bound: int | None = None,
    episodes_bound: int | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    match_flags: bool = False,
) -> DataFrame:
    """Attach dimension attributes to deduplicated events by exact id.

    ``users`` and ``episodes`` are conformed dimensions (one row per id);
    the bounds are proven upper limits on their row counts, used to decide on
    broadcasting. With ``match_flags`` the result also carries ``user_known``
    and ``episode_known``, telling an unknown id from a known id whose attributes
    are NULL.
    """
    u = users.select("user_id", "signup_date", "country", F.lit(True).alias("user_known"))
    e = episodes.select(
        "episode_id",
        "podcast_id",
        "episode_title",
        "release_date",
        "episode_duration_seconds",
        F.lit(True).alias("episode_known"),
    )
    joined = left_join_dimension(events, u, "user_id", users_bound, max_broadcast_rows)
    joined = left_join_dimension(joined, e, "episode_id", episodes_bound, max_broadcast_rows)
    cols = [*SILVER_COLUMNS]
    if match_flags:
        cols += [
            F.coalesce("user_known", F.lit(False)).alias("user_known"),
            F.coalesce("episode_known", F.lit(False)).alias("episode_known"),
        ]
    return joined.select(*cols)


def build_silver(
    bronze_events: DataFrame,
    bronze_users: DataFrame,
    bronze_episodes: DataFrame,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    match_flags: bool = False,
) -> DataFrame:
    """The wide silver table: valid, deduplicated and enriched events.

    The dimension feeds are counted first (cheap on Parquet) to prove whether
    their conformed rows may be broadcast.
    """
    events = dedup_landed(bronze_events)
    return enrich(
        events,
        dim_users(bronze_users),
        dim_episodes(bronze_episodes),
        users_bound=row_bound(bronze_users),
        episodes_bound=row_bound(bronze_episodes),
        max_broadcast_rows=max_broadcast_rows,
        match_flags=match_flags,
    )
