"""Tests for URL filtering rules and path templates, using synthetic sites."""

import re

import pytest
from pyspark.sql import functions as F

from arcwise.llm.queries import URL_RULES, url_verdicts
from arcwise.llm.queries_sql import URL_RULE_MATCHES_SQL
from arcwise.llm.url_filter import classify_urls
from arcwise.session import create_small_df
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_rows, physical_plan

LONG_PATH = "/deep" * 3000
RULE_CASES = [
    (
        "http://A.Example.COM/en/x?q=/#f",
        "a.example.com",
        "/en/x",
        "example.com/en/",
        "block",
    ),
    (
        "https://www.example.com/en/",
        "www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?/en/", "example.com", "", None, "allow"),
    ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://net/es/a://b.com/", "net", "/es/a://b.com/", "net/es/", "block"),
    ("://É.net/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
    ("http://a.net/fr", "a.net", "/fr", None, "allow"),
    (f"http://a.org{LONG_PATH}", "a.org", LONG_PATH, None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def collect_url_verdicts(spark, labelled_urls):
    pages = create_small_df(spark, labelled_urls, "url string, spam boolean")
    rows = classify_urls(pages, is_bad=F.col("spam")).collect()
    return {
        row.url: (row.template, pytest.approx(row.purity), row.verdict) for row in rows
    }


def test_applies_longest_matching_rule_to_edge_case_urls(spark):
    pages = with_conflicting_columns(
        create_small_df(spark, [row[:1] for row in RULE_CASES], "url string")
    )
    verdicts = classify_urls(pages, URL_RULES)
    assert_same_rows(
        verdicts.select("url", "host", "path", "rule", "verdict"), RULE_CASES
    )
    assert verdicts.first().segments == "extra"
    assert not re.search("Python|Pandas|Arrow", physical_plan(verdicts))


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_small_df(spark, [], "url string"), URL_RULES).isEmpty()


def test_generalises_and_merges_templates_with_smoothed_purity(spark, either_join):
    names = ["ann", "bob", "cy", "di", "ed", "flo", "gus", "hal"]
    pages = [(f"http://forum.test/user/{name}/ads", True) for name in names]
    pages += [(f"http://forum.test/post/{n}.html", False) for n in range(20)]
    pages += [
        (f"http://shop.test/{segment}/{n}", True)
        for segment in ("tag", "find")
        for n in range(4)
    ]
    pages += [(f"http://tiny.test/tag/{n}", True) for n in range(4)]
    unlabelled_urls = ["forum.test/user/ivy/ads", "forum.test/post/99.html"]
    unlabelled_urls += ["shop.test/tag/9", "tiny.test/tag/9"]
    unlabelled_urls += [f"shop.test/item/{n}" for n in range(3)]
    results = collect_url_verdicts(
        spark, [*pages, *((f"http://{url}", None) for url in unlabelled_urls)]
    )
    assert [results[f"http://{url}"] for url in unlabelled_urls[:5]] == [
        ("/user/*/ads", 8.4 / 10, "block"),
        ("/post/{id}.html", 0.4 / 22, "allow"),
        ("/{any}/{id}", 8.4 / 10, "block"),
        ("/tag/{id}", 4.4 / 6, "allow"),
        ("/item/{id}", 0.2, "allow"),
    ]


def test_does_not_merge_branches_with_different_subtrees(spark):
    spam_by_path = {"a/x": True, "a/y": False, "b/x": False, "b/y": True}
    pages = [
        (f"http://s.test/{path}/{n}", is_spam)
        for path, is_spam in spam_by_path.items()
        for n in range(10)
    ]
    results = collect_url_verdicts(spark, pages)
    assert results["http://s.test/a/x/0"] == ("/a/x/{id}", 10.4 / 12, "block")
    assert results["http://s.test/b/x/0"] == ("/b/x/{id}", 0.4 / 12, "allow")


def test_query_matches_reference_sql(spark, medium_tables):
    expected = run_corpus_sql(medium_tables, "pages", URL_RULE_MATCHES_SQL)
    verdicts = url_verdicts(spark, medium_tables)
    rule_verdict = F.when(F.isnotnull("rule"), F.col("verdict"))
    assert_same_rows(
        verdicts.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    assert {row.verdict for row in verdicts.collect()} == {"allow", "block"}
