"""Find passwords, keys and other secrets in texts.

Two ways add up: patterns of well-known secrets, and strings too random to be written
by hand. Randomness is the Shannon entropy of the characters in a sliding window.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known secrets and their patterns, in the order in which they are listed.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
#: Least length of the value that follows a name such as ``password``.
LEAST_ASSIGNED = 6

#: Characters in a window, and the strings that are long enough to be judged.
WINDOW = 20
CANDIDATE = "[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
#: A window is random from this entropy on, in bits a character: about the lowest
#: hundredth of random strings of each class. Sixteen digits can't differ as much as all letters.
LEAST_ENTROPY = {"hex": 2.9, "other": 3.65}

#: Strings that look random and aren't secret: UUIDs, examples, paths and names with a date.
ALLOWED = [
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    "(?i)example|sample|dummy|placeholder|changeme",
    "^/?[a-z_-]+(/[a-z0-9_-]+){2,}$",
    "^[A-Za-z_-]*(19|20)[0-9]{2}[-_]?[0-9]{2}[-_]?[0-9]{2}[A-Za-z_-]*$",
]

#: Entropies are compared as whole numbers, so that every machine finds the same spans.
SCALE = 1_000_000


def running_sums(values: Column) -> Column:
    """Sum of each value and all before it: each round adds the sums twice as far back."""
    rounds = F.when(F.size(values) > 1, F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int")))
    add = lambda sums, k: F.transform(sums, lambda x, i: x + F.coalesce(
        F.get(sums, i - F.call_function("shiftleft", F.lit(1), k)), F.lit(0)
    ))
    return F.aggregate(F.coalesce(rounds, F.array().cast("array<int>")), values, add)


def places(text: Column, pattern: str, matches: Column) -> Column:
    """``start``, ``end`` (code points, end exclusive) and ``found`` text of all matches."""
    lengths = F.zip_with(
        F.slice(F.split(text, pattern), F.lit(1), F.size(matches)), matches, lambda gap, m: F.length(gap) + F.length(m)
    )
    return F.zip_with(running_sums(lengths), matches, lambda end, m: F.struct(
        (end - F.length(m)).alias("start"), end.alias("end"), m.alias("found")
    ))


def random_part(found: Column) -> Column:
    """``first`` and ``last`` character (from 0) of the windows that are random; -1 if none is.

    Moving the window by one character changes the counts of two characters, and with
    them the sum of ``n log n`` that the entropy follows from.
    """
    weight = F.array(*(F.lit(round(SCALE * n * math.log2(n)) if n else 0) for n in range(WINDOW + 2)))
    most = {kind: round(SCALE * WINDOW * (math.log2(WINDOW) - bits)) for kind, bits in LEAST_ENTROPY.items()}
    limit = F.when(found.rlike("^[0-9A-Fa-f]+$"), most["hex"]).otherwise(most["other"])
    symbols = F.transform(F.split(found, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)

    def slide(symbols: Column, limit: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            enters, leaves = F.get(symbols, i), F.coalesce(F.get(symbols, i - WINDOW), F.lit(-1))
            fewer = F.coalesce(F.get(state["counts"], leaves), F.lit(0))
            more = F.get(state["counts"], enters) - (enters == leaves).cast("int")
            total = (
                state["total"] + F.get(weight, more + 1) - F.get(weight, more)
                + F.when(leaves >= 0, F.get(weight, fewer - 1) - F.get(weight, fewer)).otherwise(0)
            )
            random = (i >= WINDOW - 1) & (total <= limit)
            return F.struct(
                F.transform(state["counts"], lambda n, c: n + (c == enters).cast("int") - (c == leaves).cast("int")).alias("counts"),
                total.alias("total"),
                F.when(random & (state["first"] < 0), i - (WINDOW - 1)).otherwise(state["first"]).alias("first"),
                F.when(random, i).otherwise(state["last"]).alias("last"),
            )

        start = F.struct(
            F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0).cast("long").alias("total"),
            F.lit(-1).alias("first"), F.lit(-1).alias("last"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), start, step, lambda s: F.struct(s["first"], s["last"])
        )

    # A one-element array binds the symbols to a name, so they are looked up once.
    bound = F.array(F.struct(symbols.alias("symbols"), limit.cast("long").alias("limit")))
    return F.get(F.transform(bound, lambda b: slide(b["symbols"], b["limit"])), F.lit(0))


def find_secrets(docs: DataFrame, text: str = "text", allowed: list[str] = ALLOWED) -> DataFrame:
    """Add ``secrets``: ``start``, ``end`` (code points, end exclusive) and ``kind`` of each secret.

    The kinds of ``PATTERNS`` are found in every text. ``random`` marks the random part of
    other strings that hold both letters and digits, unless a pattern of ``allowed``
    finds something in them. Spans are ordered by start, then by kind in the order of
    ``PATTERNS``, ``random`` last; spans of different kinds may overlap. NULL and empty
    texts have none; repeated rows are treated alike; an input column named ``secrets`` is
    replaced. Each text is worked on by itself, without a shuffle.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    patterns = PATTERNS | {"random": CANDIDATE}
    kept = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "secrets"))
    matched = docs.select(kept.alias("doc"), body.alias("body"), *(
        F.regexp_extract_all(body, F.lit(pattern), F.lit(0)).alias(kind) for kind, pattern in patterns.items()
    ))

    def spans(kind: str, rank: int) -> Column:
        at = places(F.col("body"), patterns[kind], F.col(kind))
        if kind == "assign":
            at = F.filter(at, lambda m: F.length(F.regexp_extract(m["found"], patterns[kind], 1)) >= LEAST_ASSIGNED)
        if kind == "random":
            known = [f"^({PATTERNS['access']}|{PATTERNS['hex']})$", *allowed]
            at = F.filter(at, lambda m: m["found"].rlike("[0-9]") & m["found"].rlike("[A-Za-z]") & ~F.greatest(
                *(m["found"].rlike(pattern) for pattern in known), F.lit(False)
            ))
            at = F.filter(F.transform(at, lambda m: F.struct(m["start"], random_part(m["found"]).alias("part"))),
                          lambda m: m["part"]["first"] >= 0)
            at = F.transform(at, lambda m: F.struct(
                (m["start"] + m["part"]["first"]).alias("start"), (m["start"] + m["part"]["last"] + 1).alias("end")
            ))
        found = F.transform(at, lambda m: F.struct(
            m["start"].cast("long").alias("start"), F.lit(rank).alias("rank"), m["end"].cast("long").alias("end"), F.lit(kind).alias("kind")
        ))
        return F.when(F.size(kind) > 0, found).otherwise(F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string>>"))

    every = F.array_sort(F.concat(*(spans(kind, rank) for rank, kind in enumerate(patterns))))
    return matched.select("doc.*", F.transform(every, lambda s: F.struct(s["start"], s["end"], s["kind"])).alias("secrets"))
