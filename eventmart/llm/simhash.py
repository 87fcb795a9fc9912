"""SimHash fingerprints of texts, and the search for fingerprints that are nearly equal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.ordering import bucket_of, key_bounds, order_key

SPACES = r"[\x20\x09-\x0D]+"
#: Bits of a fingerprint: two 64-bit hashes of each term.
BITS = 128
#: Votes for bits i and i + 32 of a hash are counted in the halves of one long.
LANES = 0x0000000100000001


def _terms(text: Column) -> Column:
    """Pairs of neighbouring words, each with its weight: the letters of both words.

    Long words are rare, so they say more about a text than ``of the``.
    """
    words = F.array_remove(F.split(text, SPACES), "")
    pairs = lambda words: F.transform(words, lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1)).alias("a"),
        F.least(F.length(w) + F.coalesce(F.length(F.get(words, i + 1)), F.lit(0)), F.lit(32)).cast("long").alias("w"),
    ))
    return F.get(F.transform(F.array(words), pairs), F.lit(0))


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (32 hexadecimal digits) of each text.

    Every term votes on each bit with its weight; a bit is set where more weight is for
    it than against. Equal texts have equal fingerprints, and the share of differing
    bits grows with the angle between two texts' term weights. ``keys`` must tell the
    rows apart. NULL and empty texts have no votes: their fingerprint is all zeros.

    Votes are summed inside each task before the shuffle, one row for each text.
    """
    terms = texts.select(*keys, F.explode_outer(_terms(F.coalesce(F.col(text), F.lit("")))).alias("t"))
    terms = terms.select(*keys, "t.a", F.xxhash64("t.a").alias("b"), F.coalesce("t.w", F.lit(0)).alias("w"))
    lane = lambda h, i: F.sum(F.shiftright(F.col(h), i).bitwiseAND(F.lit(LANES)) * F.col("w")).alias(f"{h}{i}")
    votes = terms.groupBy(*keys).agg(F.sum("w").alias("w"), *(lane(h, i) for h in "ab" for i in range(32)))
    # 2 x votes for the bit > all votes, in the low and the high half of each sum.
    low = lambda c: 2 * F.col(c).bitwiseAND(F.lit(0xFFFFFFFF)) > F.col("w")
    high = lambda c: 2 * F.shiftrightunsigned(c, 32) > F.col("w")
    bit = lambda on: F.when(on, "1").otherwise("0")
    half = lambda h: F.lpad(F.conv(F.concat(
        *(bit(high(f"{h}{i}")) for i in reversed(range(32))), *(bit(low(f"{h}{i}")) for i in reversed(range(32)))
    ), 2, 16), 16, "0")
    return votes.select(*keys, F.lower(F.concat(half("a"), half("b"))).alias("fingerprint"))


def bits_apart(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    part = lambda c, i: F.conv(F.substring(c, i, 8), 16, 10).cast("long")
    return sum(F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(1, BITS // 4, 8))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits, 0 to 1: about 0.5 for unrelated texts."""
    return 1 - bits_apart(a, b) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, table: DataFrame, radius: int = 3) -> DataFrame:
    """Every pair (``fingerprint``, ``near``) at most ``radius`` bits apart.

    Fingerprints are cut into ``radius`` + 1 blocks. Two within the radius agree in at
    least one block, so one table for each block, keyed by the block moved to the front,
    finds all of them; the distance of the whole fingerprints then decides. Copies
    count once: join the documents back by fingerprint. ``queries`` is a chosen set,
    searched against all of ``table``; both have ``fingerprint``. NULLs match nothing.
    """
    cuts = [round(i * BITS / 4 / (radius + 1)) for i in range(radius + 2)]

    def blocks(rows: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        return rows.where(value.isNotNull()).select(value.alias(name)).distinct().select(
            name, F.posexplode(F.array(*(F.substring(name, a + 1, b - a) for a, b in zip(cuts, cuts[1:]))))
        )

    left, right = blocks(queries, "fingerprint"), blocks(table, "near")
    return left.join(right, ["pos", "col"]).where(
        bits_apart(F.col("fingerprint"), F.col("near")) <= radius
    ).select("fingerprint", "near").distinct()


def compare_with_next(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint each text, the same text edited, and the next document's text.

    The edited text has its last half (rounded down, in code points) replaced by as many
    code points from the start of the next document in the order of ``key``; the last
    document is followed by the first. Returns ``key``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    NULL texts count as empty. NULL keys come first and repeated keys are ordered by
    text. A table of one row is its own next. Each text is shuffled once, to the other
    texts of its key range; the first row of a range also goes to the range before it.
    """
    bounds = key_bounds(docs, key)
    k, last = order_key(key), len(bounds) - 1
    here = bucket_of(k, bounds)
    first = k == F.get(F.array(*(F.lit(b).cast("long") for b in bounds or [0])), here)
    guest = F.struct(F.when(here == 0, last).otherwise(here - 1).alias("bucket"), F.lit(True).alias("guest"))
    host = F.struct(here.alias("bucket"), F.lit(False).alias("guest"))
    placed = docs.select(
        F.col(key).alias("id"), k.alias("k"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        F.explode(F.when(first, F.array(host, guest)).otherwise(F.array(host))).alias("at"),
    ).select("id", "k", "text", "at.*")
    inside = Window.partitionBy("bucket").orderBy("guest", "k", "text")
    follow = placed.select(
        "*", F.row_number().over(inside).alias("nth"), F.lead("text").over(inside).alias("next_text")
    ).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), F.col("n_chars").cast("int") - half),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half),
    )
    keys = ["bucket", "nth", "guest", "id", "n_chars", "edited_sha256", "edited"]
    texts = follow.withColumn("changed", F.when(~F.col("guest"), edited)).select(
        "bucket", "nth", "guest", "id", "n_chars", F.sha2("changed", 256).alias("edited_sha256"),
        F.explode(F.when(F.col("guest"), F.array(F.struct(F.lit(False).alias("edited"), F.col("text").alias("body"))))
                  .otherwise(F.array(F.struct(F.lit(False).alias("edited"), F.col("text").alias("body")),
                                     F.struct(F.lit(True).alias("edited"), F.col("changed").alias("body"))))).alias("x"),
    ).select("bucket", "nth", "guest", "id", "n_chars", "edited_sha256", "x.*")
    prints = fingerprints(texts, keys, "body")
    pick = lambda on: F.max(F.when(F.col("edited") == on, F.col("fingerprint")))
    both = prints.groupBy("bucket", "nth", "guest", "id", "n_chars", "edited_sha256").agg(
        pick(False).alias("fingerprint"), pick(True).alias("edited_fingerprint")
    )
    next_print = F.lead("fingerprint").over(Window.partitionBy("bucket").orderBy("nth"))
    return both.withColumn("next_fingerprint", next_print).where(~F.col("guest")).select(
        F.col("id").alias(key), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
