"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

UTC = "UTC"

#: Spark's setting to remove a query's shuffle files when it ends, not when the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times are UTC wall-clock text; parsing them and taking their calendar
    date must not depend on the machine's zone, or two instants can collapse at a
    clock change.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def use_event_splits(spark: SparkSession) -> None:
    """Read at most 32 MB of a file in one task, unless the session has a size of its own.

    A stored event takes about 10 bytes in a file but 100 to 200 while rows are
    deduplicated. Spark's default of 128 MB would give one task 14 million events, more
    than its share of memory, and the rest would be spilled to disk.
    """
    if spark.conf.get(SPLIT_BYTES, None) is None:
        spark.conf.set(SPLIT_BYTES, "32m")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is read from the session (``spark.checkpoint.dir`` or the folder given to
    ``SparkContext.setCheckpointDir``); a machine-local temporary folder would be
    lost with its executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return found.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, unique to one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"
