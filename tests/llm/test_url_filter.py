"""Test the range join against brute-force matching of every rule to every URL. The hosts are synthetic."""

import random

import pytest

from stillhere.llm import plans, plans_sql
from stillhere.llm.url_filter import RULE_SCHEMA, classify_urls
from stillhere.session import create_small_dataframe
from tests.llm.brute_force import url_verdict
from tests.support import assert_same_rows, assert_same_table, run_sql


def run_url_filter(spark, urls, rules, **options):
    return classify_urls(
        create_small_dataframe(spark, zip(urls), "url string"),
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        **options,
    )


def test_parses_and_classifies_example_urls(spark):
    expected = [
        (
            "https://WWW.Example.com/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://a.example.com/en/",
            "a.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?/en/", "example.com", "", None, "allow"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://É.net/fr/://com/\n", "É.net", "/fr/://com/\n", "net/fr/", "block"),
        (
            "http://net/es/" + "a" * 100_000,
            "net",
            "/es/" + "a" * 100_000,
            "net/es/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in (None, "", "example.com/en/", "://")),
    ]
    assert_same_rows(
        run_url_filter(spark, [row[0] for row in expected], plans.URL_RULES), expected
    )


def test_nested_and_tied_rules_match_brute_force_across_ranges(spark):
    rng = random.Random(0)

    def make_host():
        return ".".join(
            rng.choices(["a", "b", "a-b", "ab", "é", "\U0001f600"], k=rng.randint(1, 4))
        )

    def make_path():
        return "".join(rng.choices(["/a", "/b", "/", "/a.b"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), make_host(), make_path()) for _ in range(300)
    ]
    urls = [
        f"http://{make_host() if i % 3 else 'a.a'}{make_path()}{i % 2 * f'/{i}'}"
        for i in range(3000)
    ]
    expected = [(url, *url_verdict(url, rules, "block")) for url in urls]
    assert_same_rows(run_url_filter(spark, urls, rules, default="block"), expected)


def test_ignores_invalid_rules_and_treats_null_path_as_empty(spark):
    rules = [
        ("block", None, "/"),
        ("block", "", ""),
        (None, "a", "/"),
        ("maybe", "a", "/"),
        ("block", "B", None),
    ]
    verdicts_df = run_url_filter(spark, ["x://a/", "x://b", None], rules).select(
        "rule", "verdict"
    )
    assert_same_rows(verdicts_df, [(None, "allow"), ("b", "block"), (None, "allow")])
    assert run_url_filter(spark, ["x://a/"], []).first().verdict == "allow"
    with pytest.raises(ValueError, match="default verdict"):
        run_url_filter(spark, [], [], default="maybe")


def test_url_verdicts_plan_matches_sql(spark, small_dir):
    assert_same_table(
        plans.url_verdicts(spark, small_dir).toArrow(),
        run_sql(small_dir, plans_sql.URL_VERDICTS),
    )
