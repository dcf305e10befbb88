"""Judge URLs by site rules and by patterns that are looked up by a literal token.

A pattern is a piece of URL text in which ``*`` stands for anything, ``^`` for a
separator or the end, and a leading ``||`` for the start of a host name or of one
of its labels.  Each pattern is filed under one of its whole words, the one that
the URLs at hand contain least often.  A URL's words fetch the patterns filed
under them, and only those run as regular expressions.
"""

from __future__ import annotations

import re
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SiteRule:
    """``verdict`` for a host, its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


SITE_RULES = (
    SiteRule("net", "/", "block"),
    SiteRule("example.net", "/en/", "allow"),
    SiteRule("example.com", "/de/", "block"),
    SiteRule("org", "/fr/", "allow"),
)
#: Patterns of pages that are spam, advertising or downloads rather than prose.
BLOCKED_PATTERNS = (
    "||spam-farm.", "||free-bets.", "||casino.", "||ads.", "||adserver.", "||tracker.", "/ads/", "/adserver/", "/banner/*click",
    "/casino/", "/porn/", "/viagra^", "/wp-login.php", "/download/*.exe^", "/download/*.zip^", "?affiliate=", "&affiliate=",
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or without ``://``."""
    mark = F.locate("://", url)
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def site_rule(host: Column, path: Column, rules: tuple[SiteRule, ...]) -> Column:
    """Struct ``(name, verdict)`` of the longest rule that fits, else NULL."""
    fitting = [
        F.when(
            ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: (-len(r.name), r.name))
    ]
    return F.coalesce(*fitting) if fitting else F.lit(None).cast("struct<name:string,verdict:string>")


def pattern_regex(pattern: str) -> str:
    """The Java regular expression of a pattern, for lower-cased URLs."""
    anchored = pattern.startswith("||")
    body = pattern[2:] if anchored else pattern
    special = {"*": ".*", "^": "(?:[^a-z0-9_.%-]|$)"}
    start = "^[a-z][a-z0-9+.-]*://(?:[^/?#]*\\.)?" if anchored else ""
    return "(?s)" + start + "".join(special.get(c) or re.escape(c) for c in body.lower())


def pattern_words(pattern: str) -> list[str]:
    """Words that stand whole in every URL the pattern fits."""
    body = pattern.lower().replace("||", "/", 1) if pattern.startswith("||") else pattern.lower()
    return re.findall(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])", body)


def url_words(url: Column) -> Column:
    return F.array_distinct(F.split(F.lower(url), "[^a-z0-9]+"))


def pattern_hits(urls: DataFrame, patterns: tuple[str, ...]) -> DataFrame:
    """Distinct values of ``urls.url`` that fit a pattern, each with the first such ``pattern``."""
    spark = urls.sparkSession
    filed = [(p, pattern_regex(p), w) for p in sorted(set(patterns)) for w in pattern_words(p)]
    if wordless := set(patterns) - {p for p, _, _ in filed}:
        raise ValueError(f"patterns without a whole word can't be looked up: {sorted(wordless)}")
    rules = spark.createDataFrame(filed, "pattern string, regex string, word string")
    words = urls.where("url is not null").distinct().select("url", F.explode(url_words(F.col("url"))).alias("word"))
    seen = words.join(rules.select("word").distinct(), "word", "left_semi").groupBy("word").count()
    index = (
        rules.join(seen, "word", "left").groupBy("pattern", "regex")
        .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word"))
    )
    fits = words.join(index, "word").where("lower(url) rlike regex")
    return fits.groupBy("url").agg(F.min("pattern").alias("pattern"))


def filter_urls(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
    rules: tuple[SiteRule, ...] = SITE_RULES, patterns: tuple[str, ...] = BLOCKED_PATTERNS,
) -> DataFrame:
    """Judge every row's URL: ``(<id_col>, host, path, rule, verdict, pattern)``.

    The longest fitting site rule decides; where none fits, a fitting pattern
    blocks and anything else, NULL included, is allowed.  One row per input row.
    """
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    host, path = host_and_path(F.col("url"))
    parts = urls.join(pattern_hits(urls.select("url"), patterns), "url", "left").select(
        "id", host.alias("host"), path.alias("path"), "pattern"
    )
    judged = parts.withColumn("site", site_rule(F.col("host"), F.col("path"), rules))
    by_pattern = F.when(F.col("pattern").isNotNull(), "block").otherwise("allow")
    return judged.select(
        F.col("id").alias(id_col), "host", "path", F.col("site.name").alias("rule"),
        F.coalesce("site.verdict", by_pattern).alias("verdict"), "pattern",
    )
