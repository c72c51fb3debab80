"""Tests for URL filter rules and the tree-based classifier. All hosts are fictitious."""

import math

import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import assert_same_rows
from varietal.llm import url_filter
from varietal.sources.tables import create_local_table

RULES_SCHEMA = "host string, path string, verdict string"
LABELLED_URLS_SCHEMA = "url string, label int"


def test_longest_matching_rule_takes_precedence(spark):
    rules = [
        ("org", "/", "allow"),
        ("Example.org", "/es/", "block"),
        (None, "/", "block"),
    ]
    rules += [("tie.net", None, "allow"), ("tie.net", "", "block")]
    long_path = "/" + "x" * 200_000
    cases = [
        (
            "http://WWW.Example.ORG/es/A?x#y",
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?to=http://a.org/", "example.org", "", None, "allow"),
        ("http://Ä.org:80/es/\n", "Ä.org:80", "/es/\n", None, "allow"),
        (f"x://org{long_path}", "org", long_path, "org/", "allow"),
        ("http://tie.net#/", "tie.net", "", "tie.net", "block"),
        ("example.org/es/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    pages_df = create_local_table(spark, [case[:1] for case in cases], "url string")
    untrained_model = url_filter.fit_url_model(
        create_local_table(spark, [], LABELLED_URLS_SCHEMA)
    )
    classified_df = url_filter.classify_urls(
        with_conflicting_columns(pages_df, "host", "row"),
        create_local_table(spark, rules, RULES_SCHEMA),
        untrained_model,
    )
    assert_same_rows(
        classified_df.select("row.url", "host", "path", "rule", "verdict"), cases
    )


def test_lexical_features(spark):
    urls_df = create_local_table(spark, [("h://a-1.aa/b//c?d=1&e",)], "url string")
    parsed_df = urls_df.withColumns(url_filter.split_url("url"))
    row = parsed_df.withColumns(url_filter.lexical_features()).first()
    assert (row.length, row.host_depth, row.path_depth, row.parameters) == (21, 2, 2, 2)
    assert (row.digit_ratio, row.host_entropy) == pytest.approx(
        (2 / 21, 0.5 + math.log2(6) / 2)
    )


def test_model_classifies_unseen_urls(spark):
    def make_url(n: int) -> str:
        return (
            f"http://win-{n * 7919}.test/?id={n}&r=1"
            if n % 2
            else f"https://news.test/{n}/a"
        )

    train_rows = [(make_url(n), n % 2) for n in range(200)] + [
        (None, 0),
        (make_url(0), None),
    ]
    model = url_filter.fit_url_model(
        create_local_table(spark, train_rows, LABELLED_URLS_SCHEMA),
        max_rows=100,
        trees=3,
    )
    test_rows = [(make_url(n), ["allow", "block"][n % 2]) for n in range(200, 240)]
    test_rows += [(None, None), ("x://new.suffix", None)]
    pages_df = create_local_table(spark, test_rows, "url string, truth string")
    empty_rules_df = create_local_table(spark, [], RULES_SCHEMA)
    results = url_filter.classify_urls(pages_df, empty_rules_df, model).collect()
    assert len(results) == 42 and all(
        row.row.truth in (None, row.verdict) for row in results
    )
    assert all(0 <= row.block_score <= 1 for row in results)
    assert url_filter.classify_urls(pages_df.limit(0), empty_rules_df, model).isEmpty()
