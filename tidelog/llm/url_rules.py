"""Allow and block rules for URLs, looked up by hash.

A URL is expanded into the expressions that a rule could have: each suffix of its host at
a dot, joined with each prefix of its path that is as long as some rule's path. Rules and
expressions meet in an equi-join on a short hash prefix; the full digest confirms the
match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.llm.tables import columns_of

PREFIX = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every host suffix with every path prefix of the given lengths."""
    labels = F.split(host, r"\.", -1)
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fitting = F.filter(F.array(*map(F.lit, lengths)), lambda n: n <= F.length(path))
    prefixes = F.transform(fitting, lambda n: F.substring(path, F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url",
               default: str = "allow") -> DataFrame:
    """Judges each URL by ``rules`` (rule, verdict), where a rule is host and path, like ``example.org/a/``.

    A rule fits its host and all subdomains if the URL's path starts with the rule's path;
    the longest fitting rule decides, and ``default`` where none fits: a URL that no list
    names is let through. Returns page_id, host, path, rule and verdict for every row. A
    null URL, or one without ``://``, has an empty host and path and fits no rule.

    The distinct lengths of rule paths come to the driver; there are no more of them than
    the longest path has characters.
    """
    known = rules.select(F.col("rule"), F.col("verdict"), F.sha2("rule", 256).alias("digest"))
    known = known.where("rule like '%/%'").withColumn("short", F.substring("digest", 1, PREFIX))
    length = F.length("rule") - F.instr(F.col("rule"), "/") + 1
    lengths = sorted(r[0] for r in known.select(length).distinct().collect())
    own = columns_of(pages, page_id=id_column, url=url_column)
    own = own.select("page_id", url_host(own.url).alias("host"), url_path(own.url).alias("path"))
    if not lengths:
        return own.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    places = own.where("host != ''").select("host", "path").distinct()
    asked = places.select("host", "path", F.explode(expressions(F.col("host"), F.col("path"), lengths)).alias("expression"))
    asked = asked.select("host", "path", F.sha2("expression", 256).alias("asked")).withColumn("short", F.substring("asked", 1, PREFIX))
    rank = F.struct(F.length("rule").alias("n"), (-F.instr(F.col("rule"), "/")).alias("m"), "rule", "verdict")
    best = (asked.join(known, "short").where("asked = digest").groupBy("host", "path").agg(F.max(rank).alias("best")))
    return own.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
