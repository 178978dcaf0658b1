"""Allow or block URLs by pattern rules, trying only rules whose rarest token a URL has.

Every rule names literal tokens that any URL it fits must contain.  It is
indexed by the one fewest URLs have, so a URL's tokens fetch few candidates,
and only those run their regular expression.  DataFrame functions only.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is searched in host and path; of the rules that fit, the highest ``rank`` decides."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    rank: int


def site_rule(verdict: str, host: str, path: str = "/") -> UrlRule:
    """A rule for a host with all its subdomains and the paths that start with ``path``."""
    tokens = re.findall("[0-9A-Za-z]+", host + path[: path.rfind("/") + 1])
    name = host + path
    return UrlRule(name, verdict, rf"^(?:[^/]*\.)?{re.escape(name)}", tuple(tokens), len(name))


def word_rule(verdict: str, word: str) -> UrlRule:
    """A rule for hosts with ``word`` as a part between dots or hyphens; any site rule outranks it."""
    return UrlRule(f"*{word}*", verdict, rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", (word,), 0)


#: Words that junk sites carry in their host names.
JUNK_WORDS = ("ads", "adult", "bets", "casino", "cheap", "clickbait", "lottery", "malware", "phishing", "pills", "porn", "spam", "xxx")


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path; A-Z in lower case; empty without ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge(pages: DataFrame, rules: Iterable[UrlRule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, the deciding ``rule`` (NULL if none fits) and the ``verdict``.

    Ties in rank go to the rule whose name comes last.  NULL and malformed
    URLs have empty parts and the verdict ``otherwise``; repeated rows stay.
    """
    spark = pages.sparkSession
    listed = [(r.name, r.verdict, r.pattern, list(r.tokens), r.rank) for r in rules]
    if any(not r[3] for r in listed):
        raise ValueError("every rule needs a literal token")
    table = spark.createDataFrame(listed, "rule string, verdict string, pattern string, tokens array<string>, rank int")
    parts = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    sites = parts.select("host", "path").where("host != ''").distinct()
    site = F.concat("host", "path")
    tokens = sites.select("host", "path", F.explode(F.array_distinct(F.split(site, "[^0-9A-Za-z]+"))).alias("token"))
    named = table.select("rule", F.explode("tokens").alias("token"))
    counts = tokens.join(named.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (named.join(counts, "token", "left").groupBy("rule")
             .agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"].alias("token")))
    indexed = table.drop("tokens").join(index, "rule")
    best = (tokens.join(indexed, "token").where(F.expr("concat(host, path) rlike pattern"))
            .groupBy("host", "path").agg(F.max(F.struct("rank", "rule", "verdict")).alias("_best")))
    return (parts.join(best, ["host", "path"], "left")
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(otherwise))})
            .drop("_best"))
