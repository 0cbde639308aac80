"""Tests for rule-based URL classification with a token-based fallback. All URLs are synthetic."""

import math
from itertools import combinations, pairwise

import pytest
from pyspark.sql.functions import col, nvl2

from snapledger.llm import plans
from snapledger.llm.urls import classify_urls, score_naive_bayes, segment
from tests.llm import brute_force
from tests.llm.samples import collect_rows, with_clashing_columns
from tests.support import row_multiset, make_df

WORD_COUNTS = {
    "best": 50,
    "online": 40,
    "on": 90,
    "line": 30,
    "down": 20,
    "downloads": 9,
    "news": 60,
}


def apply_url_rules(spark, pages, rules=()):
    pages_df = with_clashing_columns(
        make_df(spark, list(pages), "page_id long, url string")
    )
    return classify_urls(
        pages_df,
        make_df(spark, list(WORD_COUNTS.items()), "word string, count long"),
        rules,
    )


def assert_rules_match(verdicts_df, pages):
    rule_matches_df = verdicts_df.select(
        "page_id", "host", "path", "rule", nvl2("rule", "verdict", "rule")
    )
    assert row_multiset(rule_matches_df) == row_multiset(
        brute_force.match_url_rule(*page) for page in set(pages)
    )


def test_sample_urls_follow_rules_and_fallback_blocks_only_spam_hosts(
    spark, sample_dir
):
    verdicts_df = plans.url_verdicts(spark, sample_dir)
    assert_rules_match(
        verdicts_df, collect_rows(spark, sample_dir, "pages", ("page_id", "url"))
    )
    unmatched_df = (
        verdicts_df.filter("rule IS NULL")
        .select(col("host").contains("-"), "verdict")
        .distinct()
    )
    assert row_multiset(unmatched_df) == row_multiset(
        [(True, "block"), (False, "allow")]
    )


def test_edge_case_urls_follow_rules(spark):
    urls = [
        None,
        "",
        "a.net/",
        "://",
        "http://a.net",
        "http://A.Example.NET/en/x?y=/z#w",
    ]
    urls += [
        "http://badexample.net/en/",
        "http://example.com/DE/",
        "x://org/fr/",
        "http://É.org#/fr/",
    ]
    urls += [
        "http://a.net:80/",
        "http://a.com?to=http://b.net/",
        "http://a.net/" + "long" * 5_000,
    ]
    pages = [*enumerate(urls), (5, urls[5]), (None, urls[5])]
    verdicts_df = apply_url_rules(spark, pages, plans.URL_RULES)
    assert_rules_match(verdicts_df, pages)
    assert row_multiset(
        verdicts_df.filter("host = ''").select("tokens", "score", "verdict")
    ) == row_multiset([([], 0, "allow")] * 4)


def test_seed_words_match_segmented_tokens_not_substrings(spark):
    urls = [
        "http://bestonlinecasino.com/",
        "http://downloads.com/",
        "http://news.com/bestpoker",
    ]
    urls += [f"http://news.com/{n}" for n in range(20)]
    blocked_df = (
        apply_url_rules(spark, enumerate(urls))
        .filter("verdict = 'block'")
        .select("tokens")
    )
    assert row_multiset(blocked_df) == row_multiset(
        [(["best", "online", "casino", "com"],), (["news", "com", "best", "poker"],)]
    )


@pytest.mark.parametrize("run", ["x", "bestonline", "qqnewsonzz", "downloadson"])
def test_segment_returns_maximum_likelihood_split(run):
    def likelihood(words):
        return math.prod(
            WORD_COUNTS.get(word, 10.0 ** -len(word)) / 1_000 for word in words
        )

    split_offsets = (
        offsets
        for size in range(len(run))
        for offsets in combinations(range(1, len(run)), size)
    )
    splits = (
        [run[start:end] for start, end in pairwise([0, *offsets, len(run)])]
        for offsets in split_offsets
    )
    assert segment(run, WORD_COUNTS, 1_000) == max(splits, key=likelihood)


def test_naive_bayes_posterior_matches_manual_calculation(spark):
    rows = [
        ("a", "", ["bad", "both"]),
        ("b", "", ["both", "good"]),
        ("c", "", ["good", "good"]),
    ]
    urls_df = make_df(spark, rows, "host string, path string, tokens array<string>")
    scores = dict(
        score_naive_bayes(urls_df, col("host") == "a").select("host", "score").collect()
    )
    # Three pseudocounts are split 3:5 by class, so "good" has likelihoods (0 + 3/8) / 3 and (3 + 5/8) / 5.
    odds = 2 / 3 * (5 / 29) ** 2
    assert scores["c"] == pytest.approx(odds / (1 + odds), abs=1e-6)


def test_empty_input_returns_no_rows(spark):
    assert apply_url_rules(spark, []).isEmpty()
