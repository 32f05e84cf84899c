"""URL filters: pattern rules found by their rarest literal token, with DataFrame functions alone.

A list of rules can be long, and running every pattern on every URL is their product. Here each rule
waits under the one token that its pattern can't match without and that is rarest among the URLs. The
tokens of a URL fetch the rules that wait under them, and only those run their regular expression.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hosts that are blocked wherever one of these words stands between dots or hyphens.
BLOCKED_WORDS = ("adult", "casino", "gambling", "malware", "phishing", "porn", "spam", "torrent", "xxx")

RULE_SCHEMA = "rule string, action string, pattern string, tokens array<string>, weight int"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """Host after the first ``://``, with A to Z in lower case; empty without ``://`` or for NULL."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), _UPPER, _UPPER.lower()), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to a ``?``, a ``#`` or the end; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_tokens(address: Column) -> Column:
    """Distinct runs of ASCII letters and digits."""
    return F.array_distinct(F.filter(F.split(address, "[^A-Za-z0-9]+"), lambda token: token != ""))


def site_rule(action: str, address: str) -> tuple[str, str, str, list[str], int]:
    """A rule for a host, its subdomains and the paths that start as given (``example.com/news/``).
    Longer rules weigh more."""
    host, slash, path = address.partition("/")
    # A path may go on within its last token, so that token alone can't be relied on.
    whole = re.findall("[A-Za-z0-9]+", host) + re.findall("[A-Za-z0-9]+(?=[^A-Za-z0-9])", slash + path)
    return address, action, rf"^(?:[^/]*\.)?{re.escape(host)}(?=/|$){re.escape(slash + path)}", whole, len(address)


def word_rule(word: str) -> tuple[None, str, str, list[str], int]:
    """A rule without a name that blocks hosts holding a word. It gives way to every site rule."""
    return None, "block", rf"^(?:[^/]*[.-])?{re.escape(word)}(?:[.-][^/]*)?(?:/|$)", [word], 0


def rules(spark: SparkSession, sites: list[tuple[str, str]], words: tuple[str, ...] = BLOCKED_WORDS) -> DataFrame:
    """A table of rules from (action, address) pairs and words that block a host."""
    rows = [site_rule(*site) for site in sites] + [word_rule(word) for word in words]
    return spark.createDataFrame(rows, RULE_SCHEMA)


def judge(pages: DataFrame, filters: DataFrame, key: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict on every URL: ``key``, host, path, rule, verdict.

    ``filters`` has the columns of ``RULE_SCHEMA``; a pattern runs on host and path together and
    can't match without its tokens. The rule of the greatest weight counts, at equal weights a block
    before an allow, then the first in alphabetical order. Where none matches, the verdict is
    ``allow`` and the rule NULL. Repeated keys each keep their row; NULL URLs have no host and are
    allowed.
    """
    addresses = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    distinct = addresses.select("host", "path").distinct()
    tokens = distinct.select("host", "path", F.explode(address_tokens(F.concat("host", "path"))).alias("token"))
    seen = tokens.groupBy("token").count()
    waiting = (
        filters.select("*", F.explode("tokens").alias("token"))
        .join(seen, "token", "left")
        .groupBy("rule", "action", "pattern", "weight")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "token"))["token"].alias("token"))
    )
    found = (
        tokens.join(waiting, "token")
        .where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
        .groupBy("host", "path")
        .agg(F.min(F.struct((-F.col("weight")).alias("w"), (F.col("action") == "allow").alias("a"), "rule", "action")).alias("best"))
        .select("host", "path", "best.rule", F.col("best.action").alias("verdict"))
    )
    return addresses.join(found, ["host", "path"], "left").select(
        key, "host", "path", "rule", F.coalesce("verdict", F.lit("allow")).alias("verdict")
    )
