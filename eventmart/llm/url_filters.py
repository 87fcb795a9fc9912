"""Allow and block lists for URLs, matched by host suffix and path prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest on which URLs and rules meet.
SHORT_DIGITS = 8


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _folder(path: Column) -> Column:
    """The path up to and with its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has ``host``, ``path`` and ``action``. A rule fits its host and all
    subdomains where the URL's path starts with the rule's path. Among fitting rules
    the longest (host and path together) wins, then the longer host, then the
    greater action. Each URL is expanded into host suffixes and path folders, only as
    deep as some rule goes; the expressions meet the rules' on a short digest prefix,
    and the full digest and the rest of the path confirm the match. Each distinct host
    and path is judged once, however many pages share it.

    NULL, empty and malformed URLs have an empty host and path, fit only rules with an
    empty host, and else get ``default`` and a NULL rule. Repeated pages and repeated
    rules are allowed. Input columns with the names of the added ones are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict")
    rules = rules.select(
        F.coalesce(F.lower("host"), F.lit("")).alias("rule_host"),
        F.coalesce("path", F.lit("")).alias("rule_path"),
        F.col("action"),
    ).distinct()
    rules = rules.withColumn("digest", F.sha2(F.concat_ws("\n", "rule_host", _folder(F.col("rule_path"))), 256))
    depth = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.max(F.size(F.split("rule_path", "/"))).alias("folders"),
    ).first()
    labels, folders = depth.labels or 1, depth.folders or 1

    split = pages.select(
        F.struct(*(F.col(f"`{c}`") for c in pages.columns)).alias("page"),
        url_host(F.col(f"`{url}`")).alias("host"),
        url_path(F.col(f"`{url}`")).alias("path"),
    )
    head = lambda text, mark, n: F.call_function("substring_index", F.col(text), F.lit(mark), n)
    # The last 1, 2, ... labels of the host; "" stands for rules without a host.
    suffixes = F.array_distinct(F.concat(
        F.array(F.lit("")),
        F.transform(F.sequence(F.lit(1), F.lit(labels)), lambda i: head("host", ".", -i)),
    ))
    # The path's folders from the root down, each with its closing slash.
    prefixes = F.array_distinct(F.concat(
        F.array(F.lit("")),
        F.transform(F.sequence(F.lit(1), F.lit(folders)), lambda i: _folder(F.concat(
            head("path", "/", i), F.when(F.size(F.split("path", "/")) > i, "/").otherwise("")
        ))),
    ))
    expanded = (
        split.select("host", "path").distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"), prefixes.alias("prefixes"))
        .select("host", "path", "suffix", F.explode("prefixes").alias("prefix"))
        .select("host", "path", F.sha2(F.concat_ws("\n", "suffix", "prefix"), 256).alias("full"))
    )
    short = lambda digest: F.substring(digest, 1, SHORT_DIGITS)
    fits = expanded.join(rules, short("full") == short("digest")).where(
        (F.col("full") == F.col("digest")) & F.col("path").startswith(F.col("rule_path"))
    )
    best = fits.groupBy("host", "path").agg(F.max(F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("long"),
        F.length("rule_host").alias("host_long"),
        "action", "rule_host", "rule_path",
    )).alias("best"))
    return split.join(best, ["host", "path"], "left").select(
        "page.*", "host", "path",
        F.concat("best.rule_host", "best.rule_path").alias("rule"),
        F.coalesce("best.action", F.lit(default)).alias("verdict"),
    )
