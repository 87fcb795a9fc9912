"""Text quality measures and a cascade of rules that stops at the first rejection."""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
#: Words in a repeated passage.
WINDOW = 8
#: Rows on which the rules' costs and rejections are estimated. Only speed depends on it.
SAMPLE_ROWS = 2000


def _repeated_words(hashes: Column, windows: Column) -> Column:
    """Words covered by windows that occur at least twice in the text."""
    ranked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(ranked: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(ranked, j)["h"] == x["h"], F.lit(False))
        places = F.array_sort(F.transform(
            F.filter(ranked, lambda x, j: same(x, j - 1) | same(x, j + 1)), lambda x: x["i"]
        ))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
            lambda a, i: F.struct(
                (i + WINDOW).alias("end"), (a["n"] + i + WINDOW - F.greatest(i, a["end"])).alias("n")
            ),
            lambda a: a["n"],
        )

    # A one-element array binds the sorted windows to a name, so they are sorted once.
    found = F.get(F.transform(F.array(ranked), covered), F.lit(0))
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), found).otherwise(0)


def measure_quality(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """Add the measures that the rules use, from whole texts.

    ``n_words`` (words between white space), ``word_chars`` (their code points),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_shouts`` (exclamation marks),
    ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an earlier
    one) and ``n_repeat_words`` (words inside 8-word passages that the text holds at
    least twice). A NULL text counts as empty: all measures are 0. Input columns with
    these names are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_shouts", "n_lines", "n_dup_lines", "n_repeat_words"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    body = F.coalesce(F.col(f"`{text}`") if isinstance(text, str) else text, F.lit(""))
    count = lambda kind: F.length(F.regexp_replace(body, kind, ""))
    with_words = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    split = docs.select(
        F.struct(*kept).alias("doc"),
        F.transform(F.array_remove(F.split(body, SPACES), ""), lambda w: F.xxhash64(w)).alias("hashes"),
        count(SPACES).alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        count("[^!]+").alias("n_shouts"),
        with_words.alias("lines"),
    )
    hashes = F.col("hashes")
    windows = F.when(F.size(hashes) >= WINDOW, F.transform(
        F.slice(hashes, F.lit(1), F.size(hashes) - (WINDOW - 1)),
        lambda h, i: F.xxhash64(h, *(F.get(hashes, i + k) for k in range(1, WINDOW))),
    )).otherwise(F.array().cast("array<bigint>"))
    return split.withColumn("windows", windows).select(
        "doc.*",
        F.size("hashes").cast("long").alias("n_words"),
        F.col("word_chars").cast("long"),
        F.col("n_symbols").cast("long"),
        F.col("n_shouts").cast("long"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(hashes, F.col("windows")).cast("long").alias("n_repeat_words"),
    )


def quality_rules() -> dict[str, Column]:
    """Rules on the measures; each is true where it rejects."""
    more = lambda part, percent, whole: 100 * F.col(part) > percent * F.col(whole)
    return {
        "symbols": more("n_symbols", 15, "n_words"),
        "shouting": more("n_shouts", 15, "n_words"),
        "repeated_lines": more("n_dup_lines", 30, "n_lines"),
        "word_length": more("word_chars", 2500, "n_words") | ~more("word_chars", 150, "n_words"),
    }


def order_rules(
    rows: DataFrame, rules: Mapping[str, Column], measure: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    sample_rows: int = SAMPLE_ROWS,
) -> list[str]:
    """Names of the rules, most rejections per second first, from a sample of the rows.

    ``measure`` adds the columns that the rules need, to the sample alone; about
    ``sample_rows`` rows are drawn from the whole table.

    The order affects the speed of a cascade, never which rows it keeps. Without rows
    the rules keep their given order.
    """
    total = rows.count()
    if not total:
        return list(rules)
    sample = measure(rows.sample(min(1.0, sample_rows / total), seed=1)).persist()
    try:
        sample.count()

        def rejected(rule: Column) -> tuple[int, float]:
            began = time.perf_counter()
            n = sample.agg(F.count_if(F.coalesce(rule, F.lit(False)))).first()[0]
            return n, time.perf_counter() - began

        idle = min(rejected(F.lit(False))[1] for _ in range(2))
        worth = {}
        for name, rule in rules.items():
            n, seconds = rejected(rule)
            worth[name] = n / max(seconds - idle, 1e-3)
        return sorted(rules, key=lambda name: -worth[name])
    finally:
        sample.unpersist()


def first_rejection(rules: Mapping[str, Column], order: list[str]) -> Column:
    """Name of the first rule that rejects the row, NULL if none does.

    ``coalesce`` stops at its first value, so later rules aren't evaluated for rows
    that an earlier one rejects. A rule that gives NULL doesn't reject.
    """
    return F.coalesce(*(F.when(rules[name], F.lit(name)) for name in order), F.lit(None).cast("string"))


def judge_quality(docs: DataFrame, text: str | Column = "text") -> DataFrame:
    """Measures of each document with ``base_failed``, ``rejected_by`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated passages.
    Other rows go through the cascade of ``quality_rules``. NULL and empty texts fail
    the base rule; an empty table gives no rows; repeated rows are judged alike.
    """
    docs, rules = docs.drop("base_failed", "rejected_by", "kept"), quality_rules()
    measured = measure_quality(docs, text)
    order = order_rules(docs, rules, lambda sample: measure_quality(sample, text))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "rejected_by", F.when(~F.col("base_failed"), first_rejection(rules, order))
    ).withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that ``judge_quality`` keeps, with their own columns, whatever their names.

    NULL and empty texts are left out; repeated rows are all kept or all left out; an
    empty table gives no rows.
    """
    # A plain filter would be moved below the measures and repeat them in its condition.
    passed = F.explode(F.when(F.col("kept"), F.array(F.lit(True)))).alias("passed")
    whole = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    return judge_quality(whole, F.col("document").getField(text)).select("document", passed).select("document.*")
