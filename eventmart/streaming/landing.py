"""Continuous, exactly-once landing of JSON event files into bronze.

A text-file stream picks up only files it has not seen (the checkpoint records
them), and each micro-batch appends its rows to the bronze events table with
one landing instant per batch. The append skips source files the table already
holds, so a batch retried after a crash between the write and the checkpoint
commit does not double rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.session import use_utc
from eventmart.sources import landing
from eventmart.sources.tables import Warehouse, append_table, read_table, stage


def read_json_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of newly arriving files under ``folder``, with each line's file URI."""
    # Landing folders keep their history: never skip a file for its age.
    reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line")
    )


def start_json_landing(
    spark: SparkSession,
    lines: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append every new file's events to ``bronze_events`` exactly once."""
    use_utc(spark)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        instant = dt.datetime.now(dt.UTC).replace(tzinfo=None)
        landed = landing.land_json_lines(batch, ingest_ts=F.lit(instant).cast("timestamp"))
        seen = read_table(session, wh, "bronze_events").select("_source_file").distinct()
        fresh = stage(landed.join(seen, "_source_file", "left_anti"), wh, f"landing-{batch_id}")
        append_table(fresh, wh, "bronze_events")

    writer = lines.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
