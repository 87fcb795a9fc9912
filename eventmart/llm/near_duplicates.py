"""Groups of documents whose word shingles are nearly the same, without listing pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.chunks import slices
from eventmart.llm.components import connected_components, stored
from eventmart.llm.ordering import order_key
from eventmart.llm.shingles import (
    BAND_BITS,
    SeenSignatures,
    ShingleSets,
    Similarity,
    differences,
    links_beside_center,
    set_id,
    signatures,
)
from eventmart.session import new_run_dir

#: Sets compared with one center in a task; larger groups are spread over tasks.
GROUP_ROWS = 2000

#: Differences from a center that one task works on at once; larger groups are split.
GROUP_ELEMENTS = 2_000_000

#: Signatures that one task searches for repeated ones.
TASK_SIGNATURES = 2_000_000


def shingle_sets(docs: DataFrame, words: int, similarity: Similarity) -> DataFrame:
    """``n`` (size of the shingle set), ``set_id`` (NULL for the empty set) and signatures of each row.

    ``bands`` has the signatures (``buckets``) in each band of sizes, how many of them linked
    sets share at ``least``, and the ``band`` in their lowest bits; copies within a task have them once.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, seen = ShingleSets(words), set()
        for batch in slices(batches, 100):
            sizes, ids, bands = [], [], []
            for text in batch.column(1).to_pylist():
                elements = sets(text)
                i = set_id(elements) if len(elements) else None
                bands.append(None if i is None or i in seen else signatures(elements, similarity))
                if len(seen) < 1_000_000:
                    seen.add(i)
                sizes.append(len(elements))
                ids.append(i)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(bands, pa.list_(pa.struct({"buckets": pa.list_(pa.int64()), "least": pa.int32(), "band": pa.int32()})))],
                ["doc", "text_hash", "n", "set_id", "bands"],
            )

    return docs.mapInArrow(
        measure,
        "doc long, text_hash long, n long, set_id long, bands array<struct<buckets: array<long>, least: int, band: int>>",
    )


def _in_company(rows: DataFrame) -> DataFrame:
    """The rows whose ``bucket`` holds several sets, with its number of rows ``n``."""
    useful = rows.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("low"), F.max("id").alias("high"))
    return rows.join(useful.where("low != high").select("bucket", "n"), "bucket")


def _repeated_signatures(members: DataFrame) -> DataFrame:
    """``id`` and ``bucket`` for each signature that occurs in several rows.

    Most signatures occur once, and this step sees them all. So they are dealt out by value
    as packed numbers, shuffled once, and only the repeated ones become rows. A task keeps each
    different signature once, however many sets share it.
    """
    rows = members.where("bands is not null").select("set_id", F.flatten("bands.buckets").alias("buckets"))
    total = rows.agg(F.sum(F.size("buckets"))).first()[0] or 0
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TASK_SIGNATURES + 1)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2000):
            buckets = batch.column(1).flatten().to_numpy()
            ids = np.repeat(batch.column(0).to_numpy(), pc.list_value_length(batch.column(1)).to_numpy())
            part = (buckets.view(np.uint64) >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
            order = np.argsort(part, kind="stable")
            numbers, starts = np.unique(part[order], return_index=True)
            pack = lambda values: pa.array([v.tobytes() for v in np.split(values[order], starts[1:])][: len(numbers)], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pack(ids), pack(buckets)], ["part", "ids", "buckets"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = SeenSignatures()
        for batch in slices(batches, 100):
            ids, buckets = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int64) for c in ("ids", "buckets"))
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in seen.repeated(ids, buckets)], ["id", "bucket"])

    dealt = rows.mapInArrow(deal, "part int, ids binary, buckets binary")
    return dealt.repartitionById(parts, "part").mapInArrow(find, "id long, bucket long")


def _star_edges(members: DataFrame, run: str) -> DataFrame:
    """``center`` and ``id`` for each set that shares a bucket with others.

    The center of a bucket is its member that meets most other sets, so in a group of
    edited copies it is near the original. Sets that share fewer signatures with all others
    together than a link needs are left out first.
    """
    again = stored(_repeated_signatures(members), f"{run}/again")
    band = F.col("bucket").bitwiseAND(int(BAND_BITS)).cast("int").alias("band")
    met = stored(_in_company(again).select("*", band), f"{run}/met")
    needs = members.select(F.col("set_id").alias("id"), F.explode("bands").alias("x")).groupBy("id", "x.band").agg(
        F.min("x.least").alias("least")
    )
    found = met.groupBy("id", "band").agg(F.count("*").alias("found"))
    able = found.join(needs, ["id", "band"]).where("found >= least")
    shared = stored(_in_company(met.drop("n").join(able.select("id", "band"), ["id", "band"], "left_semi")), f"{run}/shared")
    met = shared.groupBy("id").agg(F.avg("n").alias("met"))
    centers = shared.join(met, "id").groupBy("bucket").agg(F.max(F.struct("met", "id")).alias("best"))
    return shared.join(centers.select("bucket", F.col("best.id").alias("center")), "bucket").where(
        "id != center"
    ).select("center", "id").distinct()


def _compare(edges: DataFrame, texts: DataFrame, words: int, similarity: Similarity) -> DataFrame:
    """Compare each set with its center: ``center``, ``id``, ``linked`` and, for the groups
    that are too large for one task, the sizes and differences (``apart``) of both.

    Rows are sorted so that a center comes before its sets. A task keeps the differences of
    one center's sets and also finds the links among them, which are returned like those
    with a center. Centers with many sets are repeated over as many tasks as needed.
    """
    shares = edges.groupBy("center").agg(F.expr(f"count(*) div {GROUP_ROWS} + 1").alias("shares"))
    others = edges.join(shares, "center").select(
        "center", F.expr("pmod(xxhash64(id), shares)").alias("share"), F.lit(1).alias("place"), "id", "shares"
    )
    centers = shares.select(
        "center", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)).alias("share"),
        F.lit(0).alias("place"), F.col("center").alias("id"), "shares",
    )

    def links(group: list[tuple]) -> list[tuple]:
        """The links with the center and those among its sets."""
        if not group:
            return []
        centers, ids, linked, center_sizes, sizes, apart = zip(*group)
        found = [(c, i, True, None, None, None) for c, i, joined in zip(centers, ids, linked) if joined]
        if len(found) < len(group) > 1:
            pairs = links_beside_center(center_sizes[0], sizes, apart, linked, similarity)
            found += [(ids[i], ids[j], True, None, None, None) for i, j in pairs]
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, current, center = ShingleSets(words), None, np.zeros(0, np.uint64)
        group: list[tuple] = []
        elements, whole = 0, True

        def rows(out: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.bool_(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, t) for v, t in zip(zip(*out) if out else [[]] * len(types), types)],
                ["center", "id", "linked", "center_size", "size", "apart"],
            )

        for batch in slices(batches, 100):
            out: list[tuple] = []
            for c, place, i, text, shares in zip(*(batch.column(k).to_pylist() for k in range(5))):
                if place == 0:
                    out += links(group)
                    group, elements, whole = [], 0, shares == 1
                other = sets(text)
                if set_id(other) != i:  # another text under a repeated key
                    continue
                if place == 0:
                    current, center = c, other
                elif c == current:
                    apart = differences(center, other)
                    common = (len(center) + len(other) - len(apart)) // 2
                    linked = similarity.links(common, len(center), len(other))
                    group.append((c, i, linked, len(center), len(other), apart.view(np.int64)))
                    elements += len(apart)
                    if not whole or elements > GROUP_ELEMENTS:
                        out, group, whole = out + group, [], False
            yield rows(out)
        yield rows(links(group))

    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = others.union(centers).join(texts, "id").select("center", "share", "place", "id", "text", "shares")
    return placed.repartition(parts, "center", "share").sortWithinPartitions("center", "share", "place").select(
        "center", "place", "id", "text", "shares"
    ).mapInArrow(compare, "center long, id long, linked boolean, center_size int, size int, apart array<long>")


def _other_links(compared: DataFrame, similarity: Similarity) -> DataFrame:
    """Links ``a``, ``b`` between sets of one center, of which one at least doesn't link with it.

    For groups whose differences were too many for one task. A group is split into shares by
    its size; each pair of shares is one task's work.
    """
    compared = compared.where("apart is not null")
    groups = compared.groupBy("center").agg(
        (F.sum(F.size("apart")) / GROUP_ELEMENTS).cast("int").alias("last"),
        F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("free"),
    ).where("n > 1 and free > 0")
    spread = compared.join(groups.select("center", "last"), "center").withColumn(
        "share", F.expr("pmod(xxhash64(id), last + 1)")
    ).withColumn("other", F.explode(F.sequence(F.lit(0), "last")))

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].tolist()
        found = links_beside_center(
            int(rows["center_size"].iloc[0]), rows["size"].tolist(), rows["apart"].tolist(), rows["linked"].tolist(), similarity
        )
        return pd.DataFrame([(ids[i], ids[j]) for i, j in found], columns=["a", "b"], dtype="int64")

    return spread.groupBy("center", F.least("share", "other").alias("i"), F.greatest("share", "other").alias("j")).applyInPandas(
        find, "a long, b long"
    )


def _grouped(docs: DataFrame, words: int, percent: int, key: str, text: str) -> DataFrame:
    """``doc`` (order key), ``text_hash``, ``n``, ``root`` and ``component`` of each document.

    ``root`` tells groups apart even where their smallest keys (``component``) are equal;
    both are NULL for texts without words.
    """
    spark, similarity = docs.sparkSession, Similarity(percent)
    run = new_run_dir(spark, "near-duplicates")
    docs = docs.select(order_key(key).alias("doc"), F.col(text).alias("text"))
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    signed = stored(shingle_sets(hashed, words, similarity), f"{run}/signed")
    members = stored(signed.drop("bands"), f"{run}/members")
    firsts = members.where("set_id is not null").groupBy("set_id").agg(F.min(F.struct("doc", "text_hash")).alias("first")).select(
        "set_id", "first.*"
    )

    edges = stored(_star_edges(signed, run), f"{run}/edges")
    # The signatures take much room and aren't needed any more: no rows replace them.
    spark.createDataFrame([], "set_id long").write.mode("overwrite").parquet(f"{run}/signed")
    if edges.isEmpty():
        groups = firsts.select("set_id", F.col("set_id").alias("root"), F.col("doc").alias("component"))
    else:
        needed = edges.select("id").union(edges.select("center")).distinct()
        chosen = firsts.join(needed, firsts.set_id == needed.id).select("id", "doc", "text_hash")
        # Rows may share a key or have none; a set needs one of its texts.
        texts = hashed.join(chosen, ["doc", "text_hash"]).groupBy("id").agg(F.first("text").alias("text"))
        compared = stored(_compare(edges, texts, words, similarity), f"{run}/compared")
        direct = compared.where("linked").select(F.col("center").alias("a"), F.col("id").alias("b"))
        links = direct.union(_other_links(compared, similarity))
        roots = connected_components(links)
        placed = firsts.join(roots, firsts.set_id == roots.id, "left").select(
            "set_id", "doc", F.coalesce("root", "set_id").alias("root")
        )
        groups = placed.join(placed.groupBy("root").agg(F.min("doc").alias("component")), "root").select("set_id", "root", "component")
    return members.join(groups, "set_id", "left").select("doc", "text_hash", "n", "root", "component")


def near_duplicate_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``key``, ``n_shingles``, ``component_id`` and ``text_hash`` of each document.

    Two documents link when the Jaccard similarity of their sets of ``words``-word
    shingles is at least ``percent`` / 100; ``component_id`` is the smallest key that
    links reach. Every link counts, however large a group of copies is:

    1. Equal sets become one. PartEnum signatures put sets that can link into buckets.
    2. Each set is compared with the center of its buckets only.
    3. Sets that link with each other but not with the center share a certain part of
       their differences from it, and are found by those.

    NULL keys count as the smallest and give a NULL ``component_id``. Texts without words
    have no shingles and link with nothing; repeated rows are returned each; an empty table
    gives no rows. Other columns are left out.
    """
    least = F.lit(-(2**63))
    return _grouped(docs, words, percent, key, text).select(
        F.nullif("doc", least).alias(key), F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component", "doc"), least).alias("component_id"), "text_hash",
    )


def keep_one_of_each_group(
    docs: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The documents without near duplicates: of each group the one with the smallest key.

    Documents without words are all kept, whatever their number. Where several rows of a
    group have that key, the one with the least text hash stays. Groups that share a key,
    or have none, keep one row each.
    """
    groups = _grouped(docs, words, percent, key, text).where("n = 0 or doc = component")
    chosen = groups.groupBy("root", "doc", "text_hash").agg(F.count("*").alias("rows")).groupBy(
        "root", F.when(F.col("root").isNull(), F.struct("doc", "text_hash")).alias("own")
    ).agg(F.min(F.struct("doc", "text_hash", "rows")).alias("best")).select(
        F.col("best.doc").alias("kept_key"), F.col("best.text_hash").alias("kept_hash"),
        (F.col("root").isNotNull() & (F.col("best.rows") > 1)).alias("again"),
    )
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), order_key(key).alias("kept_key"), F.xxhash64(F.col(text)).alias("kept_hash"))
    found = whole.join(chosen, ["kept_key", "kept_hash"])
    once = found.where("again").dropDuplicates(["kept_key", "kept_hash"])
    return found.where("not again").select("document.*").union(once.select("document.*"))
