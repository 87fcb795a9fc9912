"""Table schemas, namespaces, reads and writes that survive a crash.

Tables are Parquet. Each layer (bronze, silver, gold) is a catalog namespace;
each table lives under a caller-given warehouse folder, so a job never writes
where its inputs are read from.

A table is replaced by writing a fresh folder and then pointing the catalog at it, which
is one step: readers see all old rows or all new ones. When only some dates are
replaced, the new rows are first written aside and noted in the table's properties, so
``finish_writes`` can complete an interrupted write.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventmart.session import SHUFFLE_CLEANUP, use_event_splits

S = T.StringType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LINEAGE = (("_source_file", S), ("_ingest_ts", TS))

BRONZE_USERS = _schema(("user_id", S), ("signup_date", S), ("country", S), *LINEAGE)
BRONZE_EPISODES = _schema(
    ("episode_id", S),
    ("podcast_id", S),
    ("title", S),
    ("release_date", S),
    ("duration_seconds", S),
    *LINEAGE,
)
BRONZE_EVENTS = _schema(
    ("event_type", S),
    ("user_id", S),
    ("episode_id", S),
    ("timestamp", S),
    ("duration", S),
    ("_corrupt_record", S),
    *LINEAGE,
)
SILVER_EVENTS = _schema(
    ("user_id", S),
    ("episode_id", S),
    ("podcast_id", S),
    ("event_type", S),
    ("event_ts", TS),
    ("event_date", T.DateType()),
    ("duration", T.IntegerType()),
    ("country", S),
    ("signup_date", T.DateType()),
    ("episode_title", S),
    ("release_date", T.DateType()),
    ("episode_duration_seconds", T.IntegerType()),
    ("_ingest_ts", TS),
    ("_source_file", S),
)
SILVER_EVENTS_REJECTED = _schema(
    ("event_type", S),
    ("user_id", S),
    ("episode_id", S),
    ("timestamp", S),
    ("duration", S),
    ("event_ts", TS),
    ("_ingest_ts", TS),
    ("_source_file", S),
    ("reject_reasons", T.ArrayType(S, True)),
)
GOLD_EPISODE_DAILY = _schema(
    ("episode_id", S),
    ("episode_title", S),
    ("event_date", T.DateType()),
    ("play_count", T.LongType()),
    ("complete_count", T.LongType()),
    ("avg_duration_seconds", T.DoubleType()),
)
GOLD_USER_ENGAGEMENT = _schema(
    ("user_id", S),
    ("country", S),
    ("listen_events", T.LongType()),
    ("avg_session_duration_seconds", T.DoubleType()),
    ("distinct_episodes", T.LongType()),
)
GOLD_COUNTRY_LTR = _schema(
    ("country", S),
    ("avg_listen_through_rate", T.DoubleType()),
    ("completions", T.LongType()),
)


DIM_USERS_STATE = _schema(
    ("user_id", S), ("signup_date", T.DateType()), ("country", S), ("_ingest_ts", TS), ("_source_file", S)
)
DIM_EPISODES_STATE = _schema(
    ("episode_id", S),
    ("podcast_id", S),
    ("episode_title", S),
    ("release_date", T.DateType()),
    ("episode_duration_seconds", T.IntegerType()),
    ("_ingest_ts", TS),
    ("_source_file", S),
)


@dataclass(frozen=True)
class TableSpec:
    layer: str
    name: str
    schema: T.StructType
    partition_by: str | None
    comment: str


# The eight declared tables of the three layers.
DECLARED_TABLES = (
    TableSpec("bronze", "bronze_users", BRONZE_USERS, None, "Landed user feed, all text"),
    TableSpec("bronze", "bronze_episodes", BRONZE_EPISODES, None, "Landed episode catalogue, all text"),
    TableSpec("bronze", "bronze_events", BRONZE_EVENTS, None, "Landed player events, all text"),
    TableSpec("silver", "silver_events", SILVER_EVENTS, "event_date", "Valid, unique, enriched events"),
    TableSpec("silver", "silver_events_rejected", SILVER_EVENTS_REJECTED, None, "Quarantined invalid events"),
    TableSpec("gold", "gold_episode_daily", GOLD_EPISODE_DAILY, "event_date", "Daily plays and completes per episode"),
    TableSpec("gold", "gold_user_engagement", GOLD_USER_ENGAGEMENT, None, "Per-user listening summary"),
    TableSpec("gold", "gold_country_ltr", GOLD_COUNTRY_LTR, None, "Listen-through rate per country"),
)

EVENT_DATES = _schema(("key_kind", S), ("key_id", S), ("event_date", T.DateType()), ("events", T.LongType()))
USER_COUNTRY_HISTORY = _schema(
    ("user_id", S), ("country", S), ("valid_from", TS), ("valid_to", TS), ("is_current", T.BooleanType())
)

# Tables that incremental jobs keep beside the declared ones.
KEPT_TABLES = (
    TableSpec("silver", "dim_users", DIM_USERS_STATE, None, "Conformed users with lineage"),
    TableSpec("silver", "dim_episodes", DIM_EPISODES_STATE, None, "Conformed episodes with lineage"),
    TableSpec("silver", "event_dates", EVENT_DATES, "event_date", "Dates with events of each listener and episode"),
    TableSpec("silver", "user_country_history", USER_COUNTRY_HISTORY, None, "Versions of the country of each listener"),
)

SPECS = {t.name: t for t in (*DECLARED_TABLES, *KEPT_TABLES)}


@dataclass(frozen=True)
class Warehouse:
    """Where the layers live: a root folder plus one namespace per layer."""

    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    @classmethod
    def isolated(cls, root: str) -> Warehouse:
        """A warehouse at ``root`` whose namespaces belong to it alone, so that
        several runs in one session never share a catalog entry."""
        tag = uuid.uuid4().hex[:12]
        return cls(root, bronze=f"bronze_{tag}", silver=f"silver_{tag}", gold=f"gold_{tag}")

    def namespace(self, layer: str) -> str:
        return getattr(self, layer)

    def path(self, table: str) -> str:
        spec = SPECS.get(table)
        layer = spec.layer if spec else "extra"
        return f"{self.root}/{layer}/{table}"

    def qualified(self, table: str) -> str:
        spec = SPECS[table]
        return f"{self.namespace(spec.layer)}.{table}"


def create_namespaces(spark: SparkSession, wh: Warehouse) -> None:
    """Create the bronze, silver and gold namespaces if absent."""
    for layer in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.namespace(layer)}")


def _ddl_type(dt: T.DataType) -> str:
    return dt.simpleString()


def _create_table(spark: SparkSession, wh: Warehouse, spec: TableSpec) -> None:
    cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in spec.schema.fields)
    part = f" PARTITIONED BY ({spec.partition_by})" if spec.partition_by else ""
    # Partitions follow from the folders, so that a new location brings its own.
    with _setting(spark, "spark.sql.hive.manageFilesourcePartitions", "false"):
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {wh.qualified(spec.name)} ({cols}) USING parquet"
            f"{part} COMMENT '{spec.comment}' LOCATION '{wh.path(spec.name)}/first'"
        )


def create_declared_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the eight declared tables, empty, where they do not exist yet."""
    create_namespaces(spark, wh)
    for spec in DECLARED_TABLES:
        _create_table(spark, wh, spec)


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """A session setting for the length of a block."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def table_exists(spark: SparkSession, wh: Warehouse, table: str) -> bool:
    return spark.catalog.tableExists(wh.qualified(table))


def note(spark: SparkSession, wh: Warehouse, table: str, key: str, value: str | None) -> None:
    """Keep a note in the table's properties, for a later run to find; ``None`` removes it."""
    if value is None:
        spark.sql(f"ALTER TABLE {wh.qualified(table)} UNSET TBLPROPERTIES IF EXISTS ('{key}')")
    else:
        spark.sql(f"ALTER TABLE {wh.qualified(table)} SET TBLPROPERTIES ('{key}' = '{value}')")


def noted(spark: SparkSession, wh: Warehouse, table: str, key: str) -> str | None:
    """The note under ``key``, ``None`` if there is none."""
    rows = spark.sql(f"SHOW TBLPROPERTIES {wh.qualified(table)}").collect()
    return next((r.value for r in rows if r.key == key), None)


def _as_declared(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType) for f in spec.schema.fields])


def append_table(df: DataFrame, wh: Warehouse, table: str) -> None:
    """Append rows to a declared table (created on first use)."""
    spark, spec = df.sparkSession, SPECS[table]
    _create_table(spark, wh, spec)
    columns = spark.table(wh.qualified(table)).columns
    with _setting(spark, SHUFFLE_CLEANUP, "true"):
        _as_declared(df, spec).select(*columns).write.insertInto(wh.qualified(table))
    spark.catalog.refreshTable(wh.qualified(table))


@contextmanager
def replacing_partitions(spark: SparkSession) -> Iterator[None]:
    """Overwrites in this block replace only the partitions that they have rows for."""
    with (
        _setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"),
        _setting(spark, SHUFFLE_CLEANUP, "true"),
    ):
        yield


def _swap_partitions(spark: SparkSession, wh: Warehouse, table: str, path: str) -> None:
    """Put the rows written at ``path`` in place of the partitions that they belong to."""
    rows = spark.read.schema(SPECS[table].schema).parquet(path)
    columns = spark.table(wh.qualified(table)).columns
    with replacing_partitions(spark):
        rows.select(*columns).hint("rebalance", SPECS[table].partition_by).write.insertInto(
            wh.qualified(table), overwrite=True
        )
    spark.catalog.refreshTable(wh.qualified(table))


def overwrite_partitions(df: DataFrame, wh: Warehouse, table: str) -> None:
    """Replace only the partitions of a partitioned table that ``df`` has rows for.

    Partitions without rows in ``df`` are left exactly as they were. ``df`` may be computed
    from the table itself: its rows are written aside before any old file is touched.
    """
    spark, spec = df.sparkSession, SPECS[table]
    _create_table(spark, wh, spec)
    with written_aside(_as_declared(df, spec), wh, table) as path:
        note(spark, wh, table, "unfinished_write", path)
        _swap_partitions(spark, wh, table, path)
        note(spark, wh, table, "unfinished_write", None)


def finish_writes(spark: SparkSession, wh: Warehouse) -> None:
    """Complete partition writes that a crashed run left half done.

    Jobs that change stored tables call this first. Only one job may change a warehouse
    at a time.
    """
    for spec in SPECS.values():
        if spec.partition_by and table_exists(spark, wh, spec.name):
            path = noted(spark, wh, spec.name, "unfinished_write")
            if path:
                _swap_partitions(spark, wh, spec.name, path)
                note(spark, wh, spec.name, "unfinished_write", None)


def empty_dates(wh: Warehouse, table: str, dates: DataFrame) -> None:
    """Remove all rows of the given dates (one row each) from a table partitioned by date."""
    spark = dates.sparkSession
    for (day,) in dates.collect():  # bounded by the calendar
        others = [c for c in spark.table(wh.qualified(table)).columns if c != "event_date"]
        nothing = ", ".join(f"NULL AS `{c}`" for c in others)
        spark.sql(
            f"INSERT OVERWRITE TABLE {wh.qualified(table)} PARTITION (event_date = DATE'{day}') SELECT {nothing} WHERE false"
        )
    spark.catalog.refreshTable(wh.qualified(table))


def _staging_path(wh: Warehouse, label: str) -> str:
    return f"{wh.root}/_staging/{label}-{uuid.uuid4().hex}"


def stage(df: DataFrame, wh: Warehouse, label: str) -> DataFrame:
    """Write ``df`` to a fresh staging folder and read it back.

    Later steps start from the files, and the rows stay as they are when the tables that
    they came from change.
    """
    return staged(df.sparkSession, _write_aside(df, wh, label))


def _write_aside(df: DataFrame, wh: Warehouse, label: str) -> str:
    path = _staging_path(wh, label)
    with _setting(df.sparkSession, SHUFFLE_CLEANUP, "true"):
        df.write.parquet(path)
    return path


@contextmanager
def written_aside(df: DataFrame, wh: Warehouse, label: str) -> Iterator[str]:
    """The path of a copy of ``df`` that lasts for the block.

    Where the block fails, the copy stays, for a later run to complete the work.
    """
    path = _write_aside(df, wh, label)
    yield path
    folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def staged(spark: SparkSession, path: str) -> DataFrame:
    """Rows that were written aside at ``path``."""
    return spark.read.parquet(path)


def add_to_note(rows: DataFrame, wh: Warehouse, table: str, key: str) -> DataFrame:
    """Add distinct rows to those noted under ``key``; return all of them as stored."""
    spark = rows.sparkSession
    earlier = noted(spark, wh, table, key)
    every = rows.unionByName(staged(spark, earlier)) if earlier else rows
    path = _write_aside(every.distinct(), wh, key)
    note(spark, wh, table, key, path)
    return staged(spark, path)


def replace_table(df: DataFrame, wh: Warehouse, table: str) -> None:
    """Replace a declared table's rows (all partitions) with ``df`` in one step.

    The rows go to a fresh folder first, so ``df`` may read the table itself, and a crash
    leaves the old rows in place. Old folders stay for readers that still use them; a
    retention rule of the storage may remove them.

    Partitioned tables are rebalanced on the partition column first, so each
    date is written by a few tasks as a few files; adaptive execution splits a
    date that is too big for one task.
    """
    spark, spec = df.sparkSession, SPECS[table]
    _create_table(spark, wh, spec)
    out = _as_declared(df, spec)
    writer = out.hint("rebalance", spec.partition_by).write.partitionBy(spec.partition_by) if spec.partition_by else out.write
    path = f"{wh.path(table)}/{uuid.uuid4().hex}"
    with _setting(spark, SHUFFLE_CLEANUP, "true"):
        writer.parquet(path)
    spark.sql(f"ALTER TABLE {wh.qualified(table)} SET LOCATION '{path}'")
    spark.catalog.refreshTable(wh.qualified(table))


def read_table(spark: SparkSession, wh: Warehouse, table: str) -> DataFrame:
    """A declared table in its declared column order."""
    spec = SPECS[table]
    return spark.table(wh.qualified(table)).select(*[f.name for f in spec.schema.fields])


@dataclass(frozen=True)
class Bronze:
    """The three landed feeds."""

    events: DataFrame
    users: DataFrame
    episodes: DataFrame


def read_bronze(spark: SparkSession, folder: str) -> Bronze:
    """Read landed events, users and episodes stored as Parquet under ``folder``.

    The files are ``listen_events.parquet``, ``users.parquet`` and
    ``episodes.parquet``.
    """
    use_event_splits(spark)
    return Bronze(
        events=spark.read.parquet(f"{folder}/listen_events.parquet"),
        users=spark.read.parquet(f"{folder}/users.parquet"),
        episodes=spark.read.parquet(f"{folder}/episodes.parquet"),
    )


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the text lines of later-arriving files stored under ``folder``."""
    return spark.read.parquet(f"{folder}/raw_lines.parquet")
