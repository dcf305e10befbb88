"""URL verdicts against every rule and every pattern tried in turn."""

import re

import pytest

from citypulse.llm.url_filter import BLOCKED_PATTERNS, SITE_RULES, filter_urls, pattern_regex, pattern_words

URLS = [
    None, "", "no scheme/path", "http://", "http://net", "http://net/", "HTTP://A.NET/x?y", "https://example.net/en/page", "https://www.Example.net/en/", "https://example.net/en",
    "http://notexample.net/en/", "http://example.com/de/x#y", "http://example.com/en/de/", "http://x.org/fr/", "http://org?/fr/", "http://ads.shop.com/", "http://shop.com/ads/1",
    "http://shop.com/banner/a/click", "http://shop.com/banner/", "http://shop.com/download/a.exe", "http://shop.com/download/a.exe.txt", "http://shop.com/?affiliate=3",
    "http://shop.com/x?a=1&affiliate=3", "http://ads.net/en/", "http://casino.org/fr/a", "http://a.b/c://d.net/", "http://ümlaut.com/viagra", "http://x.com/" + "a/" * 20_000 + "ads/", "://x.net/\n/ads/",
]


def plain(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in SITE_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    rule = max(fits, key=lambda r: len(r.name), default=None)
    hits = sorted(p for p in BLOCKED_PATTERNS if url and re.search(pattern_regex(p), url.lower()))
    return host, path, rule and rule.name, rule.verdict if rule else "block" if hits else "allow", hits[0] if hits else None


def test_odd_urls(spark):
    pages = spark.createDataFrame([(i, u, "w", "h") for i, u in enumerate(URLS + URLS[:20])], "page_id long, url string, word string, host string")
    got = {r[0]: tuple(r)[1:] for r in filter_urls(pages).collect()}
    assert got == {i: plain(u) for i, u in enumerate(URLS + URLS[:20])}


def test_pages(spark, tables):
    pages = spark.read.parquet(f"{tables}/pages.parquet")
    want = {r["page_id"]: plain(r["url"]) for r in pages.collect()}
    assert {r[0]: tuple(r)[1:] for r in filter_urls(pages).collect()} == want


def test_every_pattern_has_words_of_its_own():
    assert all(pattern_words(p) for p in BLOCKED_PATTERNS)


def test_patterns_without_a_word_are_refused(spark):
    with pytest.raises(ValueError):
        filter_urls(spark.createDataFrame([(1, "http://x/")], "page_id long, url string"), patterns=("*ads*",))


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
