"""URL filtering by rules on hosts and path prefixes.

Each URL is expanded into the expressions that could match it: every suffix of
its host at a dot, with every path prefix as long as some rule's path. A short
digest prefix joins expressions with rules, the full digest confirms a match,
and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.columns import unused_name, with_fields

#: Hex digits of the digest that join expressions with rules.
PREFIX_DIGITS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column | str) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z
    lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: str, path: str) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def filter_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict added or replaced.

    ``rules`` has host, path and verdict. A rule matches its host and all hosts
    below it if the URL's path starts with the rule's. The longest match
    (host and path together) wins; of rules of equal length the one with the
    longer host, then the one that blocks. URLs that no rule matches, null ones
    included, get a null rule and the ``default`` verdict. Every row is kept.
    """
    rules = rules.where("host is not null and path is not null and verdict is not null").select(
        F.concat("host", "path").alias("rule"),
        _digest("host", "path").alias("digest"),
        F.struct(F.length(F.concat("host", "path")), F.length("host"), "verdict").alias("weight"),
        "verdict",
        F.struct(F.size(F.split("host", "\\.")).alias("labels"), F.length("path").alias("length")).alias("shape"),
    )
    # Host labels and path lengths that occur in rules, at most as many pairs as the longest rule allows.
    shapes = [tuple(row["shape"]) for row in rules.select("shape").distinct().collect()] or [(0, 0)]
    shapes = F.array(*[F.struct(F.lit(a).alias("labels"), F.lit(b).alias("length")) for a, b in shapes])
    urls = pages.select("url").where("url is not null").distinct()
    urls = urls.select("url", url_host("url").alias("host"), url_path("url").alias("path"))
    expressions = (
        urls.withColumn("shape", F.explode(shapes))
        .where("size(split(host, '[.]')) >= shape.labels and length(path) >= shape.length")
        .select(
            "url",
            F.expr("substring_index(host, '.', -shape.labels)").alias("host"),
            F.expr("substring(path, 1, shape.length)").alias("path"),
        )
        .select("url", _digest("host", "path").alias("found"))
    )
    matches = expressions.withColumn("prefix", F.substring("found", 1, PREFIX_DIGITS)).join(
        rules.withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS)), "prefix"
    )
    best = unused_name(pages, "best")
    decided = matches.where("found = digest").groupBy("url").agg(F.max(F.struct("weight", "rule", "verdict")).alias(best))
    judged = F.struct(
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        f"{best}.rule",
        F.coalesce(f"{best}.verdict", F.lit(default)).alias("verdict"),
    )
    return with_fields(pages.join(decided, "url", "left"), judged, ["host", "path", "rule", "verdict"]).drop(best)
