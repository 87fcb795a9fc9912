"""Fixity audit of archive replicas with Merkle trees over byte ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.components import stored
from eventmart.session import new_run_dir

#: Bytes of the lowest ranges, and ranges that each higher one joins, as powers of two.
RANGE_BITS, FANOUT_BITS = 16, 4


def record_digests(records: DataFrame) -> DataFrame:
    """``archive``, ``offset`` and ``digest`` (SHA-256) of each record; its bytes are read once."""
    return records.select(
        F.coalesce("archive", F.lit("")).alias("archive"),
        F.coalesce(F.col("offset").cast("long"), F.lit(-1)).alias("offset"),
        F.sha2(F.coalesce(F.col("record").cast("binary"), F.lit(b"")), 256).alias("digest"),
    )


def _combine(children: DataFrame, place: str, bits: int) -> DataFrame:
    """One digest for each range of ``2 ** bits`` places, over its children in order."""
    return children.groupBy("archive", F.shiftright(place, bits).alias("range")).agg(
        F.sha2(F.concat_ws("\n", F.count("*"), F.array_sort(F.collect_list(
            F.concat(F.lpad(F.hex(place), 16, "0"), F.lit(" "), F.col("digest"))
        ))), 256).alias("digest")
    )


def merkle_levels(digests: DataFrame, top: int, folder: str) -> list[DataFrame]:
    """Digests of the ranges, lowest level first; level ``top`` has one root for each archive."""
    levels = [stored(_combine(digests, "offset", RANGE_BITS), f"{folder}/0")]
    for level in range(1, top + 1):
        levels.append(stored(_combine(levels[-1], "range", FANOUT_BITS), f"{folder}/{level}"))
    return levels


def audit_replica(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Every record that differs between two copies of an archive set.

    Both have ``archive``, ``offset`` and ``record`` (bytes or text). Returns ``archive``,
    ``offset``, ``status`` (``changed``, ``missing`` or ``extra`` in the replica),
    ``expected`` and ``found`` (SHA-256). Roots are compared first, and only ranges that
    differ are followed down to their records, so sound archives cost one row each.

    A NULL archive counts as an empty name, a NULL offset as -1 and a NULL record as empty.
    Where several records at an offset differ, each digest has a row of its own, as
    ``missing`` or ``extra`` by its number of records.
    Equal or empty tables give no rows; other columns are left out.
    """
    run = new_run_dir(records.sparkSession, "fixity")
    sides = [stored(record_digests(r), f"{run}/{i}/records") for i, r in enumerate((records, replica))]
    last = sides[0].union(sides[1]).agg(F.max("offset")).first()[0] or 0
    top = max(0, -(-(last.bit_length() - RANGE_BITS) // FANOUT_BITS))
    trees = [merkle_levels(s, top, f"{run}/{i}") for i, s in enumerate(sides)]

    suspects = None
    for level in reversed(range(top + 1)):
        ours, theirs = (
            t[level] if suspects is None else t[level].withColumn("above", F.shiftright("range", FANOUT_BITS)).join(
                suspects.withColumnRenamed("range", "above"), ["archive", "above"], "left_semi"
            ).select("archive", "range", "digest")
            for t in trees
        )
        suspects = stored(
            ours.join(theirs.withColumnRenamed("digest", "found"), ["archive", "range"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("found"))).select("archive", "range"),
            f"{run}/suspects/{level}",
        )

    def within(side: DataFrame, name: str) -> DataFrame:
        found = side.withColumn("range", F.shiftright("offset", RANGE_BITS)).join(suspects, ["archive", "range"], "left_semi")
        return found.groupBy("archive", "offset", "digest").agg(F.count("*").alias(name))

    both = within(sides[0], "ours").join(within(sides[1], "theirs"), ["archive", "offset", "digest"], "full")
    apart = stored(both.select(
        "archive", "offset", "digest", (F.coalesce("ours", F.lit(0)) - F.coalesce("theirs", F.lit(0))).alias("lost")
    ).where("lost != 0"), f"{run}/apart")
    # One digest in place of another, as often: a changed record.
    changed = apart.groupBy("archive", "offset").agg(
        F.max(F.when(F.col("lost") < 0, F.col("digest"))).alias("new"), F.count("*").alias("n"), F.sum("lost").alias("left")
    ).where("n = 2 and left = 0").select("archive", "offset", "new")
    lost = F.col("lost") > 0
    return apart.join(changed, ["archive", "offset"], "left").where(F.col("new").isNull() | lost).select(
        "archive", "offset",
        F.when(F.col("new").isNotNull(), "changed").when(lost, "missing").otherwise("extra").alias("status"),
        F.when(lost, F.col("digest")).alias("expected"), F.when(lost, F.col("new")).otherwise(F.col("digest")).alias("found"),
    )
