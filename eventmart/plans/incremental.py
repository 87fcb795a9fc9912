"""Incremental maintenance: dimension upserts, silver upserts by date, backfills.

A warehouse built by ``initialize`` holds the bronze feeds, the conformed
dimensions with their lineage, silver, the quarantine and the marts. The jobs
here bring newly arrived drops in without a full rebuild, and every result
equals what a full rebuild over all landed rows would give:

* Survivor selection is a ``min`` over an order, so the survivor of
  (stored survivors + new rows) is the survivor of all rows. Merging a drop
  twice changes nothing.
* Only the event dates that receive rows, or whose rows carry attributes of a
  changed dimension row, are recomputed; other dates keep their files untouched. The
  ``event_dates`` table tells which dates hold a listener or an episode.
* Bronze and quarantine appends skip rows already present, so a retry
  after a failure neither loses nor doubles rows.
* Changed dimension keys and dates with outdated marts are noted until the work that
  they call for is done, so a run after a crash still finds it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.functions import parse_event_time, reject_reasons
from eventmart.operators.joins import row_bound
from eventmart.plans import gold, quality, refresh, silver
from eventmart.session import use_utc
from eventmart.sources import landing
from eventmart.sources.tables import (
    Bronze,
    Warehouse,
    add_to_note,
    append_table,
    empty_dates,
    finish_writes,
    note,
    noted,
    overwrite_partitions,
    read_table,
    replace_table,
    stage,
    staged,
    table_exists,
)

USER_ATTRS = ("signup_date", "country")
MARTS = ("gold_episode_daily", "gold_user_engagement", "gold_country_ltr")
EPISODE_ATTRS = ("podcast_id", "episode_title", "release_date", "episode_duration_seconds")

# Notes on silver and the episode-day mart: work that a finished step leaves to later ones.
CHANGED_KEYS, OUTDATED_DATES = "changed_keys", "outdated_dates"


def event_dates(silver_events: DataFrame) -> DataFrame:
    """Number of events of each listener and each episode per date."""
    keys = F.explode(F.array(
        F.struct(F.lit("user").alias("key_kind"), F.col("user_id").alias("key_id")),
        F.struct(F.lit("episode").alias("key_kind"), F.col("episode_id").alias("key_id")),
    ))
    return silver_events.select("event_date", keys.alias("key")).groupBy(
        "key.key_kind", "key.key_id", "event_date"
    ).agg(F.count("*").alias("events"))


def initialize(spark: SparkSession, bronze: Bronze, wh: Warehouse, build_layers: bool = True) -> None:
    """Land the given feeds as bronze tables and build the dimensions and,
    with ``build_layers``, silver, quarantine and marts in full."""
    use_utc(spark)
    replace_table(bronze.users, wh, "bronze_users")
    replace_table(bronze.episodes, wh, "bronze_episodes")
    events = bronze.events
    if "_corrupt_record" not in events.columns:
        events = events.withColumn("_corrupt_record", F.lit(None).cast("string"))
    replace_table(events, wh, "bronze_events")
    replace_table(silver.conform_users(silver.typed_users(bronze.users)), wh, "dim_users")
    replace_table(silver.conform_episodes(silver.typed_episodes(bronze.episodes)), wh, "dim_episodes")
    if not build_layers:
        return
    stored = Bronze(
        events=read_table(spark, wh, "bronze_events"),
        users=read_table(spark, wh, "bronze_users"),
        episodes=read_table(spark, wh, "bronze_episodes"),
    )
    refresh.full_refresh(spark, stored, wh)
    replace_table(event_dates(read_table(spark, wh, "silver_events")), wh, "event_dates")


def _new_rows(rows: DataFrame, spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """Rows that the table doesn't hold yet, copy by copy.

    A retried append finds its rows stored and adds none; a file that arrives in
    several batches keeps the rows of each.
    """
    files = rows.select(F.col("_source_file").alias("_file")).distinct()
    stored = read_table(spark, wh, table)
    stored = stored.join(files, stored["_source_file"].eqNullSafe(files["_file"]), "left_semi")
    return rows.exceptAll(stored.select(rows.columns))


def _append_batch(rows: DataFrame, wh: Warehouse, table: str, batch_id: int) -> None:
    """Append a batch of a stream exactly once, however often it is retried.

    The table's size before the batch is noted first. A retry that finds this size adds
    all rows; otherwise it adds those that the interrupted append left out. Equal rows of
    different batches are all kept.
    """
    spark, size = rows.sparkSession, read_table(rows.sparkSession, wh, table).count()
    begun, _, before = (noted(spark, wh, table, "last_batch") or "").partition(":")
    if begun == str(batch_id) and int(before) < size:
        rows = _new_rows(rows, spark, wh, table)
    else:
        note(spark, wh, table, "last_batch", f"{batch_id}:{size}")
    append_table(rows, wh, table)


def _merge_dimension(
    wh: Warehouse, table: str, merged: DataFrame, kind: str, key: str, attributes: tuple[str, ...]
) -> None:
    """Store a merged dimension, after noting the keys whose attributes it changes."""
    spark = merged.sparkSession
    merged = stage(merged, wh, table)
    old = read_table(spark, wh, table).select(key, F.struct(*attributes).alias("_old"))
    same = F.col("_old").eqNullSafe(F.struct(*attributes))
    changed = merged.join(old, key, "left").where(~same).select(F.lit(kind).alias("key_kind"), F.col(key).alias("key_id"))
    if table_exists(spark, wh, "silver_events"):
        add_to_note(changed, wh, "silver_events", CHANGED_KEYS)
    replace_table(merged, wh, table)


def upsert_users(spark: SparkSession, wh: Warehouse, drop_lines: DataFrame, arrived_at: Column) -> None:
    """Land a user CSV drop to bronze, merge it into the users dimension."""
    landed = landing.land_csv_lines(drop_lines, landing.USER_COLUMNS, ingest_ts=arrived_at)
    append_table(_new_rows(landed, spark, wh, "bronze_users"), wh, "bronze_users")
    merged = silver.conform_users(read_table(spark, wh, "dim_users").unionByName(silver.typed_users(landed)))
    _merge_dimension(wh, "dim_users", merged, "user", "user_id", USER_ATTRS)


def upsert_episodes(
    spark: SparkSession, wh: Warehouse, drop_lines: DataFrame, arrived_at: Column
) -> None:
    """Land an episode CSV drop to bronze, merge it into the episodes dimension."""
    landed = landing.land_csv_lines(drop_lines, landing.EPISODE_COLUMNS, ingest_ts=arrived_at)
    append_table(_new_rows(landed, spark, wh, "bronze_episodes"), wh, "bronze_episodes")
    merged = silver.conform_episodes(read_table(spark, wh, "dim_episodes").unionByName(silver.typed_episodes(landed)))
    _merge_dimension(wh, "dim_episodes", merged, "episode", "episode_id", EPISODE_ATTRS)


def upsert_user_country_history(
    spark: SparkSession, wh: Warehouse, drop_lines: DataFrame, arrived_at: Column
) -> None:
    """Land a user CSV drop to bronze and extend the stored history of countries.

    Only listeners of the drop are worked out again, from all their landings, so an old
    drop that arrives late takes its place in time. All others keep their rows. The
    history is built from bronze where it isn't stored yet.
    """
    landed = stage(landing.land_csv_lines(drop_lines, landing.USER_COLUMNS, ingest_ts=arrived_at), wh, "landed_users")
    append_table(_new_rows(landed, spark, wh, "bronze_users"), wh, "bronze_users")
    landings = read_table(spark, wh, "bronze_users")
    if not table_exists(spark, wh, "user_country_history"):
        replace_table(quality.user_country_history(landings), wh, "user_country_history")
        return
    listed = landed.select("user_id").distinct()
    renewed = quality.user_country_history(landings.join(listed, "user_id", "left_semi"))
    kept = read_table(spark, wh, "user_country_history").join(listed, "user_id", "left_anti")
    replace_table(kept.unionByName(renewed), wh, "user_country_history")


def dimensions(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The stored users and episodes dimensions."""
    return read_table(spark, wh, "dim_users"), read_table(spark, wh, "dim_episodes")


def merge_landed_events(
    spark: SparkSession,
    wh: Warehouse,
    landed: DataFrame,
    refresh_attributes: bool = False,
    users: DataFrame | None = None,
    episodes: DataFrame | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Merge landed event rows (bronze shape) into quarantine and silver.

    Invalid rows are appended to the quarantine unless they are there already; batches of
    a stream are told apart by ``batch_id``.
    The dates touched are those of the valid rows and, with
    ``refresh_attributes``, those with events of changed dimension keys; only those
    partitions are recomputed (survivors of stored rows and new rows, enriched
    from ``users``/``episodes`` or the stored dimensions) and rewritten.
    Returns the touched dates, one row per date.
    """
    use_utc(spark)
    finish_writes(spark, wh)
    rejected = silver.quarantine(landed)
    if batch_id is None:
        append_table(_new_rows(rejected, spark, wh, "silver_events_rejected"), wh, "silver_events_rejected")
    else:
        _append_batch(rejected, wh, "silver_events_rejected", batch_id)
    fresh = stage(silver.valid_events(landed), wh, "new_valid")
    touched = fresh.select("event_date")
    changed = noted(spark, wh, "silver_events", CHANGED_KEYS) if refresh_attributes else None
    if changed:
        keys = ["key_kind", "key_id"]
        held = read_table(spark, wh, "event_dates").join(staged(spark, changed), keys, "left_semi")
        touched = touched.unionByName(held.select("event_date"))
    touched = touched.distinct()
    if refresh_attributes:
        touched = add_to_note(touched, wh, "gold_episode_daily", OUTDATED_DATES)
    else:
        touched = stage(touched, wh, "touched_dates")
    if users is None or episodes is None:
        users, episodes = dimensions(spark, wh)
    # One row per calendar date: a proven small side.
    on_dates = lambda: read_table(spark, wh, "silver_events").join(F.broadcast(touched), "event_date", "left_semi")
    before = on_dates().select(*silver.DEDUPED_COLUMNS)
    merged_keys = silver.dedup_events(before.unionByName(fresh.select(*silver.DEDUPED_COLUMNS)))
    enriched = silver.enrich(merged_keys, users, episodes, row_bound(users), row_bound(episodes))
    overwrite_partitions(enriched, wh, "silver_events")
    if table_exists(spark, wh, "event_dates"):
        overwrite_partitions(event_dates(on_dates()), wh, "event_dates")
    if changed:
        note(spark, wh, "silver_events", CHANGED_KEYS, None)
    return touched


def upsert_events(
    spark: SparkSession,
    wh: Warehouse,
    drop_lines: DataFrame,
    arrived_at: Column,
) -> DataFrame:
    """Land a JSON event drop to bronze and merge it into silver by event key.

    Returns the touched dates (see ``merge_landed_events``).
    """
    use_utc(spark)
    landed = landing.land_json_lines(drop_lines, ingest_ts=arrived_at)
    append_table(_new_rows(landed, spark, wh, "bronze_events"), wh, "bronze_events")
    return merge_landed_events(spark, wh, landed, refresh_attributes=True)


def refresh_gold(
    spark: SparkSession, wh: Warehouse, touched_dates: DataFrame | None = None, exact: bool = False
) -> None:
    """Bring the marts in line with silver after an upsert or an erasure.

    The episode-day mart is recomputed for ``touched_dates`` and for dates that earlier runs
    left outdated; user engagement (with exact distinct counts if ``exact``) and country
    LTR have no date in their grain and are rebuilt from silver.
    """
    finish_writes(spark, wh)
    outdated = noted(spark, wh, "gold_episode_daily", OUTDATED_DATES)
    dates = [df for df in (touched_dates, staged(spark, outdated) if outdated else None) if df is not None]
    s = read_table(spark, wh, "silver_events")
    if dates:
        touched = reduce(DataFrame.unionByName, dates).distinct()
        # One row per calendar date: a proven small side.
        day_rows = s.join(F.broadcast(touched), "event_date", "left_semi")
        overwrite_partitions(gold.episode_daily(day_rows), wh, "gold_episode_daily")
        _empty_lost_dates(spark, wh, "gold_episode_daily", touched)
    replace_table(gold.user_engagement(s, exact=exact), wh, "gold_user_engagement")
    replace_table(gold.country_ltr(s), wh, "gold_country_ltr")
    note(spark, wh, "gold_episode_daily", OUTDATED_DATES, None)


def _empty_lost_dates(spark: SparkSession, wh: Warehouse, table: str, dates: DataFrame) -> None:
    """Remove a table's rows on those of the given dates that silver has no rows for."""
    held = lambda name: read_table(spark, wh, name).join(F.broadcast(dates), "event_date", "left_semi").select("event_date").distinct()
    empty_dates(wh, table, held(table).join(held("silver_events"), "event_date", "left_anti"))


def _erased(user_ids: list[str]) -> Column:
    """True for rows of the given listeners, whatever the case and outer white space of the id."""
    plain = lambda user_id: F.lower(F.regexp_replace(user_id, r"(?U)^\s+|\s+$", ""))
    return F.coalesce(plain(F.col("user_id")).isin([plain(F.lit(u)) for u in user_ids]), F.lit(False))


def erase_listeners(spark: SparkSession, wh: Warehouse, user_ids: list[str]) -> DataFrame:
    """Erase listeners from bronze, silver, quarantine and dimensions, and renew the marts.

    Of silver only the dates with events of these listeners are rewritten. The dates are noted
    before the first row goes, so after a crash the next run completes the work. Returns
    ``rows_removed`` and ``rows_left`` of the seven tables that hold or count listeners.
    """
    use_utc(spark)
    finish_writes(spark, wh)
    tables = ["bronze_events", "bronze_users", "silver_events", "silver_events_rejected", *MARTS]
    count = lambda: {t: read_table(spark, wh, t).count() for t in tables}
    before = count()
    indexed = table_exists(spark, wh, "event_dates")
    held = (
        read_table(spark, wh, "event_dates").where(F.col("key_kind") == "user").withColumnRenamed("key_id", "user_id")
        if indexed else read_table(spark, wh, "silver_events")
    )
    touched = add_to_note(
        held.where(_erased(user_ids)).select("event_date").distinct(), wh, "gold_episode_daily", OUTDATED_DATES
    )
    for table in ("bronze_events", "bronze_users", "silver_events_rejected", "dim_users", "user_country_history"):
        if table_exists(spark, wh, table):
            replace_table(read_table(spark, wh, table).where(~_erased(user_ids)), wh, table)
    on_dates = lambda: read_table(spark, wh, "silver_events").join(F.broadcast(touched), "event_date", "left_semi")
    kept = on_dates().where(~_erased(user_ids))
    lost = stage(touched.join(kept.select("event_date").distinct(), "event_date", "left_anti"), wh, "lost_dates")
    overwrite_partitions(kept, wh, "silver_events")
    empty_dates(wh, "silver_events", lost)
    if indexed:
        overwrite_partitions(event_dates(on_dates()), wh, "event_dates")
        _empty_lost_dates(spark, wh, "event_dates", touched)
    refresh_gold(spark, wh)
    after = count()
    return spark.createDataFrame(
        [(t, before[t] - after[t], after[t]) for t in tables], "table_name string, rows_removed bigint, rows_left bigint"
    )


def reprocess_dates(spark: SparkSession, wh: Warehouse, from_date: str, to_date: str) -> DataFrame:
    """Backfill silver, quarantine and the episode-day mart for a date range.

    The range's rows are rebuilt from the stored bronze feeds exactly as a full
    build would give them; partitions outside the range are not touched. A
    bronze row belongs to the range when its parsed event time falls in it.
    Returns the range's silver rows.
    """
    use_utc(spark)
    lo, hi = F.to_date(F.lit(from_date)), F.to_date(F.lit(to_date))
    in_range = F.to_date("event_ts").between(lo, hi)
    bronze_events = read_table(spark, wh, "bronze_events")
    # Valid timestamps start with their date, so text bounds let Parquet skip most rows.
    dated = bronze_events.where((F.col("timestamp") >= from_date) & (F.col("timestamp") < F.date_add(hi, 1).cast("string")))
    valid = silver.valid_events(dated).where(F.col("event_date").between(lo, hi))
    landed_users, landed_episodes = (read_table(spark, wh, t) for t in ("bronze_users", "bronze_episodes"))
    rebuilt = silver.enrich(
        silver.dedup_events(valid),
        silver.dim_users(landed_users),
        silver.dim_episodes(landed_episodes),
        row_bound(landed_users),
        row_bound(landed_episodes),
    )
    finish_writes(spark, wh)
    fresh = stage(rebuilt, wh, "reprocess_silver")
    stored = read_table(spark, wh, "silver_events").where(F.col("event_date").between(lo, hi))
    dates = stage(stored.select("event_date").union(fresh.select("event_date")).distinct(), wh, "reprocess_dates")
    overwrite_partitions(fresh, wh, "silver_events")
    empty_dates(wh, "silver_events", dates.join(fresh.select("event_date").distinct(), "event_date", "left_anti"))
    overwrite_partitions(gold.episode_daily(fresh), wh, "gold_episode_daily")
    if table_exists(spark, wh, "event_dates"):
        overwrite_partitions(event_dates(fresh), wh, "event_dates")
        _empty_lost_dates(spark, wh, "event_dates", dates)
    _empty_lost_dates(spark, wh, "gold_episode_daily", dates)

    kept = read_table(spark, wh, "silver_events_rejected").where(
        F.col("event_ts").isNull() | ~in_range
    )
    fresh_rejects = silver.quarantine(bronze_events).where(in_range)
    replace_table(kept.unionByName(fresh_rejects), wh, "silver_events_rejected")
    return read_table(spark, wh, "silver_events").where(F.col("event_date").between(lo, hi))


def normalize_event_type(rows: DataFrame) -> DataFrame:
    """Repair: event types with surrounding white space or upper case become
    their trimmed, lower-cased form (``' PLAY'`` becomes ``'play'``)."""
    return rows.withColumn(
        "event_type", F.lower(F.regexp_replace("event_type", r"(?U)^\s+|\s+$", ""))
    )


def replay_quarantine(
    spark: SparkSession, wh: Warehouse, repair=normalize_event_type
) -> DataFrame:
    """Repair quarantined events, merge those that now pass into silver, and
    keep only the still-invalid ones in quarantine.

    The merge uses the silver survivor rule, so a replayed event whose key is
    already in silver never duplicates it. Returns the replayed rows that
    passed, in the landed shape after repair.
    """
    use_utc(spark)
    raw_cols = ["event_type", "user_id", "episode_id", "timestamp", "duration", "_ingest_ts", "_source_file"]
    numbered = stage(
        read_table(spark, wh, "silver_events_rejected").withColumn("_row", F.monotonically_increasing_id()),
        wh,
        "replay_input",
    )
    repaired = repair(numbered.select(*raw_cols, "_row"))
    valid = F.size(reject_reasons(event_ts=parse_event_time("timestamp"))) == 0
    passed = stage(repaired.where(valid), wh, "replay_passed")
    merge_landed_events(spark, wh, passed.drop("_row"))
    kept = numbered.join(passed.select("_row"), "_row", "left_anti").drop("_row")
    replace_table(kept, wh, "silver_events_rejected")
    return passed.drop("_row")
