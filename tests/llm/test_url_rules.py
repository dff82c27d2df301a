"""Url parts, listed rules and mined rules."""

from __future__ import annotations

from tillroll.llm.url_rules import UrlRule, judge_urls

URLS = {
    "https://EXAMPLE.org/es/7?x=1": ("example.org", "/es/7", "example.org/es/", "block"),
    "http://a.example.org/en/12#top": ("a.example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
    "http://notexample.org": ("notexample.org", "", None, "allow"),
    "http://x.com/fr/://de/": ("x.com", "/fr/://de/", "com/fr/", "allow"),
    "no scheme.com/fr/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://a.com\n/fr/1": ("a.com\n", "/fr/1", None, "allow"),
}


def test_parts_and_listed_rules(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id long, url string, host string")
    rows = sorted(judge_urls(pages).collect(), key=lambda r: r.page_id)
    assert [tuple(r)[1:] for r in rows] == list(URLS.values())


def test_mined_rules_decide_urls_without_a_listed_one(spark):
    rules = (UrlRule("org", "/", "allow"), UrlRule("com", "/", "block"))
    urls = [f"http://shop{i}.spam.com/sale/{i}" for i in range(30)] + [f"http://site{i}.news.org/story/{i}" for i in range(30)]
    asked = ["http://new.spam.net/sale/1", "http://new.news.net/story/1", "http://other.net/x"]
    pages = spark.createDataFrame(list(enumerate(asked + urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in judge_urls(pages, rules, min_support=0.1).where("page_id < 3").collect()}
    assert found == {0: "block", 1: "allow", 2: "allow"}


def test_empty_table(spark):
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
