"""Data-quality jobs: reconciliation, audits, profiles and feed-issue reports.

They read the landed feeds and the silver outputs. Single-row summaries are
combined with scalar subqueries, never by joining one-row tables on nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.functions import VALID_EVENT_TYPES, nulls_last, parse_date, parse_int
from eventmart.operators.survivors import keep_survivors
from eventmart.plans import silver as S


def silver_reconciliation(bronze_events: DataFrame, silver_flagged: DataFrame) -> DataFrame:
    """One row proving that landed = quarantined + valid and valid = duplicates + silver."""
    parsed = S.parse_events(bronze_events)
    valid = F.size("reject_reasons") == 0
    landed = parsed.agg(
        F.count("*").alias("landed_rows"),
        F.count_if(~valid).alias("quarantined_rows"),
        F.count_if(valid).alias("valid_rows"),
    )
    silver_counts = silver_flagged.agg(
        F.count("*").alias("silver_rows"),
        F.count_if(~F.col("user_known")).alias("unknown_user_rows"),
        F.count_if(~F.col("episode_known")).alias("unknown_episode_rows"),
    )
    silver_rows = silver_counts.select("silver_rows").scalar()
    return landed.select(
        "landed_rows",
        "quarantined_rows",
        "valid_rows",
        (F.col("valid_rows") - silver_rows).alias("duplicates_removed"),
        silver_rows.alias("silver_rows"),
        silver_counts.select("unknown_user_rows").scalar().alias("unknown_user_rows"),
        silver_counts.select("unknown_episode_rows").scalar().alias("unknown_episode_rows"),
        (F.col("landed_rows") == F.col("quarantined_rows") + F.col("valid_rows")).alias("balanced"),
    )


def layer_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count (repeats included)."""
    counts = [
        df.agg(F.count("*").alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _as_text(c: Column, dt: T.DataType) -> Column:
    if isinstance(dt, T.TimestampType):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return c.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, NULLs, minimum, maximum and exact distinct values for every column.

    Each column is read and grouped by itself, so its repeated values are folded before
    they are shuffled. Minimum and maximum follow the column's own order (binary for text);
    timestamps render in the session zone.
    """
    def profile(f: T.StructField) -> DataFrame:
        value = F.col("value")
        counts = df.groupBy(F.col(f"`{f.name}`").alias("value")).agg(F.count("*").alias("n"))
        return counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
            F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
            _as_text(F.min(value), f.dataType).alias("min_value"),
            _as_text(F.max(value), f.dataType).alias("max_value"),
            F.count(value).alias("distinct_count"),
        ).select(F.lit(f.name).alias("column_name"), "*")

    return reduce(DataFrame.unionByName, map(profile, df.schema.fields))


def reject_reason_summary(bronze_events: DataFrame) -> DataFrame:
    """Per landing date and broken rule: rejected rows, landed rows and their rate."""
    parsed = S.parse_events(bronze_events).withColumn("ingest_date", F.to_date("_ingest_ts"))
    landed = parsed.groupBy("ingest_date").agg(F.count("*").alias("landed_rows"))
    rejected = (
        parsed.where(F.size("reject_reasons") > 0)
        .select("ingest_date", F.explode("reject_reasons").alias("reason"))
        .groupBy("ingest_date", "reason")
        .agg(F.count("*").alias("rejected_rows"))
    )
    return rejected.join(landed, "ingest_date").select(
        "ingest_date",
        "reason",
        "rejected_rows",
        "landed_rows",
        (F.col("rejected_rows") / F.col("landed_rows")).alias("rate"),
    )


def duplicate_event_report(bronze_events: DataFrame) -> DataFrame:
    """Per landed file: repeated valid events, split into exact copies,
    redeliveries and conflicting repeats, relative to each key's survivor.

    Rows identical to the survivor (same duration, file and landing time) all
    sit in the survivor's file; one of them is the survivor, the rest are exact
    copies.
    """
    valid = S.valid_events(bronze_events)
    survivors = S.dedup_events(valid).select(
        *S.EVENT_KEY,
        F.col("duration").alias("s_duration"),
        F.col("_source_file").alias("s_file"),
        F.col("_ingest_ts").alias("s_ingest"),
    )
    same_duration = F.col("duration").eqNullSafe(F.col("s_duration"))
    same_landing = (F.col("_source_file") == F.col("s_file")) & (F.col("_ingest_ts") == F.col("s_ingest"))
    per_file = (
        valid.join(survivors, list(S.EVENT_KEY))
        .groupBy("_source_file")
        .agg(
            F.count_if(same_duration & same_landing).alias("identical"),
            F.count_if(same_duration & ~same_landing).alias("redeliveries"),
            F.count_if(~same_duration).alias("conflicting"),
        )
    )
    kept = survivors.groupBy(F.col("s_file").alias("_source_file")).agg(F.count("*").alias("kept"))
    out = per_file.join(kept, "_source_file", "left").select(
        "_source_file",
        (F.col("identical") - F.coalesce(F.col("kept"), F.lit(0))).alias("exact_copies"),
        "redeliveries",
        "conflicting",
    )
    repeats = F.col("exact_copies") + F.col("redeliveries") + F.col("conflicting")
    return out.where(repeats > 0).select(
        "_source_file", repeats.alias("repeat_rows"), "exact_copies", "redeliveries", "conflicting"
    )


def unknown_reference_report(silver_flagged: DataFrame) -> DataFrame:
    """Per day and kind (user, episode): unknown-id rows, distinct ids and the top id."""
    unknown = silver_flagged.select(
        "event_date",
        F.explode(
            F.array(
                F.when(~F.col("user_known"), F.struct(F.lit("user").alias("kind"), F.col("user_id").alias("id"))),
                F.when(
                    ~F.col("episode_known"),
                    F.struct(F.lit("episode").alias("kind"), F.col("episode_id").alias("id")),
                ),
            )
        ).alias("u"),
    ).where(F.col("u").isNotNull())
    per_id = unknown.groupBy("event_date", F.col("u.kind").alias("kind"), F.col("u.id").alias("id")).agg(
        F.count("*").alias("n")
    )
    return per_id.groupBy("event_date", "kind").agg(
        F.sum("n").cast("bigint").alias("unknown_rows"),
        F.count("*").alias("unknown_ids"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("id").alias("id")))["id"].alias("top_id"),
    )


def user_country_conflicts(bronze_users: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Users whose landed rows disagree on country, with the value the dimension keeps."""
    per_user = (
        bronze_users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.sort_array(F.collect_set("country")).alias("countries"),
            F.max(F.col("country").isNull()).alias("has_null"),
            F.count("*").alias("landed_rows"),
        )
        .where(F.size("countries") + F.col("has_null").cast("int") >= 2)
    )
    kept = dim_users.select("user_id", F.col("country").alias("kept_country"))
    return per_user.join(kept, "user_id", "left")


def user_country_history(bronze_users: DataFrame) -> DataFrame:
    """Type-2 history of each user's country: one validity interval per change.

    Rows landed at the same instant resolve as in the users dimension. The
    windows run over one row per landing of a user, bounded by the number of
    feed snapshots, not by traffic.
    """
    typed = bronze_users.where(F.col("user_id").isNotNull()).select(
        "user_id", parse_date("signup_date").alias("signup_date"), "country", "_ingest_ts", "_source_file"
    )
    snapshots = keep_survivors(
        typed,
        keys=("user_id", "_ingest_ts"),
        order=(*nulls_last("signup_date"), *nulls_last("country"), *nulls_last("_source_file")),
        carry=("country",),
    )
    w = Window.partitionBy("user_id").orderBy("_ingest_ts")
    changes = snapshots.withColumn("_prev", F.lag(F.struct("country")).over(w)).where(
        F.col("_prev").isNull() | ~F.col("_prev.country").eqNullSafe(F.col("country"))
    )
    return changes.select(
        "user_id",
        "country",
        F.col("_ingest_ts").alias("valid_from"),
        F.lead("_ingest_ts").over(w).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def file_lineage_summary(bronze_events: DataFrame, silver: DataFrame) -> DataFrame:
    """Per landed event file: rows, rejects, survivors, repeats, event-time range, landing."""
    parsed = S.parse_events(bronze_events)
    per_file = parsed.groupBy("_source_file").agg(
        F.count("*").alias("landed_rows"),
        F.count_if(F.size("reject_reasons") > 0).alias("rejected_rows"),
        F.min("event_ts").alias("min_event_ts"),
        F.max("event_ts").alias("max_event_ts"),
        F.min("_ingest_ts").alias("ingest_ts"),
    )
    kept = silver.groupBy("_source_file").agg(F.count("*").alias("silver_rows"))
    joined = per_file.join(kept, "_source_file", "left").withColumn(
        "silver_rows", F.coalesce(F.col("silver_rows"), F.lit(0)).cast("bigint")
    )
    return joined.select(
        "_source_file",
        "landed_rows",
        "rejected_rows",
        "silver_rows",
        (F.col("landed_rows") - F.col("rejected_rows") - F.col("silver_rows")).alias("removed_as_repeats"),
        "min_event_ts",
        "max_event_ts",
        "ingest_ts",
    )


def episode_catalog_issues(bronze_episodes: DataFrame) -> DataFrame:
    """Every landed catalogue row with at least one problem, and the list of problems."""
    variants = (
        bronze_episodes.where(F.col("episode_id").isNotNull())
        .groupBy("episode_id")
        .agg(
            F.count_distinct(
                F.struct("podcast_id", "title", "release_date", "duration_seconds")
            ).alias("_variants")
        )
    )
    length = parse_int("duration_seconds")
    issues = F.array_compact(
        F.array(
            F.when(F.col("episode_id").isNull(), F.lit("episode_id_null")),
            F.when(F.col("podcast_id").isNull(), F.lit("podcast_id_null")),
            F.when(F.coalesce(F.col("title"), F.lit("")) == "", F.lit("title_missing")),
            F.when(parse_date("release_date").isNull(), F.lit("release_date_invalid")),
            F.when(length.isNull(), F.lit("length_invalid")),
            F.when(length <= 0, F.lit("length_not_positive")),
            F.when(F.col("_variants") > 1, F.lit("id_conflict")),
        )
    )
    out = bronze_episodes.join(variants, "episode_id", "left").withColumn("issues", issues)
    return out.where(F.size("issues") > 0).select(
        "episode_id",
        "podcast_id",
        "title",
        "release_date",
        "duration_seconds",
        "_source_file",
        "_ingest_ts",
        "issues",
    )


def daily_quality_scorecard(bronze_events: DataFrame, silver_flagged: DataFrame) -> DataFrame:
    """Per landing day: landed, rejected, repeats removed, unknown references, valid share."""
    parsed = S.parse_events(bronze_events)
    landed = parsed.groupBy(F.to_date("_ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("landed_rows"),
        F.count_if(F.size("reject_reasons") > 0).alias("rejected_rows"),
    )
    kept = silver_flagged.groupBy(F.to_date("_ingest_ts").alias("ingest_date")).agg(
        F.count("*").alias("silver_rows"),
        F.count_if(~F.col("user_known")).alias("unknown_user_rows"),
        F.count_if(~F.col("episode_known")).alias("unknown_episode_rows"),
    )
    out = landed.join(kept, "ingest_date", "left")
    zero = F.lit(0).cast("bigint")
    silver_rows = F.coalesce(F.col("silver_rows"), zero)
    return out.select(
        "ingest_date",
        "landed_rows",
        "rejected_rows",
        silver_rows.alias("silver_rows"),
        (F.col("landed_rows") - F.col("rejected_rows") - silver_rows).alias("repeats_removed"),
        F.coalesce(F.col("unknown_user_rows"), zero).alias("unknown_user_rows"),
        F.coalesce(F.col("unknown_episode_rows"), zero).alias("unknown_episode_rows"),
        ((F.col("landed_rows") - F.col("rejected_rows")) / F.col("landed_rows")).alias("valid_share"),
    )


def near_valid_event_types(bronze_events: DataFrame) -> DataFrame:
    """Invalid event types that would be valid after trimming and lower-casing."""
    t = F.col("event_type")
    normalized = F.lower(F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))
    return (
        bronze_events.where(t.isNotNull() & ~t.isin(*VALID_EVENT_TYPES))
        .groupBy("event_type")
        .agg(F.count("*").alias("rows"), F.count_distinct("_source_file").alias("files"))
        .select(
            "event_type",
            normalized.alias("normalized"),
            normalized.isin(*VALID_EVENT_TYPES).alias("would_be_valid"),
            "rows",
            "files",
        )
    )


COUNTRY_CODE_SHAPE = r"^[A-Z]{2}$"


def users_feed_issues(bronze_users: DataFrame) -> DataFrame:
    """Per issue kind in the users feed: affected rows and distinct raw values."""
    repeated = (
        bronze_users.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count("*").alias("_copies"))
        .where(F.col("_copies") > 1)
        .select("user_id", F.lit(True).alias("_repeated"))
    )
    rows = bronze_users.join(repeated, "user_id", "left")
    country = F.col("country")
    missing = country.isNull() | (country == "")

    def kind(name: str, cond: Column, value: str) -> Column:
        return F.when(cond, F.struct(F.lit(name).alias("issue"), F.col(value).alias("value")))

    kinds = F.array(
        kind("user_id_null", F.col("user_id").isNull(), "user_id"),
        kind("signup_date_invalid", parse_date("signup_date").isNull(), "signup_date"),
        kind("country_missing", missing, "country"),
        kind("country_not_code", ~missing & ~country.rlike(COUNTRY_CODE_SHAPE), "country"),
        kind("id_repeated", F.col("_repeated").isNotNull(), "user_id"),
    )
    return (
        rows.select(F.explode(kinds).alias("k"))
        .where(F.col("k").isNotNull())
        .groupBy(F.col("k.issue").alias("issue"))
        .agg(F.count("*").alias("rows"), F.count_distinct("k.value").alias("distinct_values"))
    )


def late_arrival_report(bronze_events: DataFrame, late_after_hours: int = 24) -> DataFrame:
    """Per event date: rows landed on time, late and before their event time."""
    parsed = S.parse_events(bronze_events).where(F.col("event_ts").isNotNull())
    delay = F.unix_micros("_ingest_ts") - F.unix_micros("event_ts")
    limit = late_after_hours * 3600 * 1_000_000
    return (
        parsed.withColumn("_delay", delay)
        .groupBy(F.to_date("event_ts").alias("event_date"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_delay") > limit).alias("late_rows"),
            F.count_if(F.col("_delay") < 0).alias("negative_delay_rows"),
            (F.max("_delay") / 3_600_000_000).alias("max_delay_hours"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )
