"""Connected components of links, kept distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.session import SHUFFLE_CLEANUP, new_run_dir


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write the rows to the shared folder and read them back.

    Later steps start there, so the shuffle files behind the rows are removed at once.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that links reach, for every id in ``links`` (``a``, ``b``).

    Each round every id takes the smallest root among itself and its neighbours and then
    that root's own root, so paths shorten by half or more. Rows only meet in joins and
    groupings by id. Repeated links and self-links are allowed; no links give no rows.
    """
    run = new_run_dir(links.sparkSession, "components")
    both = stored(links.union(links.select("b", "a")).distinct(), f"{run}/links")
    roots = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "id"), f"{run}/0")
    step = 0
    while True:
        step += 1
        near = both.join(roots, both.b == roots.id).groupBy("a").agg(F.min("root").alias("near"))
        best = roots.join(near, roots.id == near.a).select("id", "root", F.least("root", "near").alias("best"))
        jump = roots.select(F.col("id").alias("best"), F.col("root").alias("further"))
        moved = stored(best.join(jump, "best").select("id", F.col("root").alias("old"), F.col("further").alias("root")), f"{run}/{step}")
        roots = moved.select("id", "root")
        if moved.where(F.col("old") != F.col("root")).isEmpty():
            return roots
