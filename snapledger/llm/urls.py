"""Filter URLs by rules, falling back to a classifier over the words in their host and path.

Names such as ``bestonlinecasino`` are segmented into words by the Viterbi algorithm under a unigram
model. A multinomial naive Bayes classifier then scores the words. It needs no labelled URLs: it
trains on all URLs, treating those with a seed word as the unwanted class (McCallum and Nigam,
1999), and so also learns the words that co-occur with the seeds.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    exp,
    explode,
    flatten,
    least,
    length,
    lit,
    log,
    lower,
    map_from_entries,
    pandas_udf,
    posexplode,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from snapledger.llm.corpus import lower_ascii, find_all_matches
from snapledger.operators.skew import KeyDistribution, salted_join
from snapledger.sources.workspace import checkpoint_to_scratch

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, pharmacy spam, adult content, advertising, link spam and piracy.
SEED_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot", "roulette", "slots"),
    *("pills", "viagra", "cialis"),
    *("porn", "xxx", "escort"),
    *("ads", "adserver", "popunder"),
    *("spam", "backlinks", "payday"),
    *("warez", "keygen", "torrents"),
)

# Hostname labels have at most 63 characters, so longer runs of letters are segmented in parts.
LETTER_RUN_PATTERN = r"\p{L}{1,63}"
MAX_WORD_LENGTH = 24
# Minimum relative frequency given to a seed word, so that segmentation finds it within names.
SEED_FREQUENCY = 1e-5
URL_KEYS = ["host", "path"]


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame,
    word_counts: DataFrame,
    rules: Sequence[UrlRule] = (),
    seed_words: Sequence[str] = SEED_WORDS,
    threshold: float = 0.5,
) -> DataFrame:
    """Allow or block the ``url`` of each ``page_id``, using ``word_counts`` from ``count_words``.

    Returns ``page_id``, ``host``, ``path``, their segmented ``tokens``, the probability ``score``
    that the URL is unwanted, the longest matching ``rule``, and the ``verdict``. A matching rule
    sets the verdict; otherwise the URL is blocked if its score is at least ``threshold``.

    A null URL, or one without ``://``, has an empty host and path. A URL without letters has no
    tokens and scores 0. Long URLs are not truncated. Ties in rule length go to the first listed.
    Rows are deduplicated by id, host and path, and a null id is treated like any other. Empty
    input gives an empty result.
    """
    url, host_path_pattern = coalesce("url", lit("")), "://([^/?#]*)([^?#]*)"
    host, path = (regexp_extract(url, host_path_pattern, group) for group in (1, 2))
    parsed_df = checkpoint_to_scratch(
        pages.select(
            "page_id", lower_ascii(host).alias("host"), path.alias("path")
        ).distinct()
    )
    url_counts = checkpoint_to_scratch(parsed_df.groupBy(*URL_KEYS).count())
    tokenized_df = checkpoint_to_scratch(
        _with_tokens(url_counts, word_counts, seed_words)
    )
    url_scores = score_naive_bayes(
        tokenized_df, arrays_overlap("tokens", _string_array_literal(seed_words))
    )
    key_distribution = KeyDistribution.from_counts(url_counts, URL_KEYS)
    scored_df = salted_join(
        parsed_df, url_scores, URL_KEYS, "left", key_distribution
    ).fillna(0.0, ["score"])
    matched_rule = _match_longest_rule(rules)
    model_verdict = when(col("score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored_df.select(
        "page_id",
        *URL_KEYS,
        coalesce("tokens", array()).alias("tokens"),
        "score",
        matched_rule[0].alias("rule"),
        coalesce(matched_rule[1], model_verdict).alias("verdict"),
    )


def count_words(df: DataFrame, text: Column) -> DataFrame:
    """Return each lower-cased alphabetic ``word`` in ``text`` with its ``count`` over all rows."""
    words = df.select(explode(find_all_matches(lower(text), r"\p{L}+")).alias("word"))
    return words.groupBy("word").count()


def segment(
    run: str, word_counts: Mapping[str, float], total_count: float
) -> list[str]:
    """Split a run of letters into its most likely word sequence under a unigram model.

    An unknown word gets the probability of a word seen once, multiplied by 0.1 per letter.
    """
    best_splits = [(0.0, 0)]
    for end in range(1, len(run) + 1):
        candidates = []
        for start in range(end):
            count = word_counts.get(run[start:end]) or 10.0 ** (start - end)
            candidates.append(
                (best_splits[start][0] + math.log(total_count / count), start)
            )
        best_splits.append(min(candidates))
    words, end = [], len(run)
    while end:
        start = best_splits[end][1]
        words.append(run[start:end])
        end = start
    return words[::-1]


def segment_runs(
    runs: DataFrame, word_counts: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Segment each distinct ``run`` of letters into ``words``.

    The unigram model stays in a DataFrame, so it can be any size: each run is joined only to the
    counts of its own substrings.
    """
    unigram_counts = checkpoint_to_scratch(
        word_counts.select("word", col("count").cast("double"))
    )
    total_count = max(
        unigram_counts.agg(F.sum("count")).first()[0] or 0, 1 / SEED_FREQUENCY
    )
    seed_counts = dict.fromkeys(seed_words, total_count * SEED_FREQUENCY)

    @pandas_udf("array<string>")
    def segment_udf(run_batch: pd.Series, counts_batch: pd.Series) -> pd.Series:
        def merge_seed_counts(counts: Mapping[str, float] | None) -> dict[str, float]:
            return seed_counts | {
                word: max(n, seed_counts.get(word, 0))
                for word, n in (counts or {}).items()
            }

        return pd.Series(
            [
                segment(run, merge_seed_counts(counts), total_count)
                for run, counts in zip(run_batch, counts_batch)
            ]
        )

    def get_substrings_at(start: Column) -> Column:
        max_length = least(lit(MAX_WORD_LENGTH), length("run") - start + 1)
        return transform(
            sequence(lit(1), max_length), lambda n: col("run").substr(start, n)
        )

    substrings = flatten(transform(sequence(lit(1), length("run")), get_substrings_at))
    candidate_words = runs.select(
        "run", explode(array_distinct(substrings)).alias("word")
    )
    substring_counts = (
        salted_join(candidate_words, unigram_counts, ["word"])
        .groupBy("run")
        .agg(map_from_entries(collect_list(struct("word", "count"))).alias("known"))
    )
    return runs.join(substring_counts, "run", "left").select(
        "run", segment_udf("run", "known").alias("words")
    )


def score_naive_bayes(urls: DataFrame, is_unwanted: Column) -> DataFrame:
    """Fit naive Bayes on the ``tokens`` of all URLs and add the ``score`` of the unwanted class.

    Additive smoothing splits one pseudocount per token between the classes in proportion to their
    size, so that a rare token is not treated as evidence for the minority class.
    """
    tokens = urls.select(
        *URL_KEYS,
        is_unwanted.alias("unwanted"),
        posexplode("tokens").alias("place", "token"),
    )
    count_exprs = (F.count("*").alias("count"), count_if("unwanted").alias("bad"))
    token_counts = checkpoint_to_scratch(tokens.groupBy("token").agg(*count_exprs))
    n_tokens, n_unwanted_tokens = (
        token_counts.agg(F.sum("count"), F.sum("bad")).fillna(0).first()
    )
    n_urls, n_unwanted_urls = urls.agg(F.count("*"), count_if(is_unwanted)).first()
    unwanted_fraction = (n_unwanted_tokens + 1) / (n_tokens + 2)
    unwanted_freq = col("bad") / unwanted_fraction + 1
    clean_freq = (col("count") - col("bad")) / (1 - unwanted_fraction) + 1
    weights = token_counts.select(
        "token", log(unwanted_freq / clean_freq).alias("weight")
    )
    log_odds = F.sum("weight") + math.log(
        (n_unwanted_urls + 1) / (n_urls - n_unwanted_urls + 1)
    )
    ordered_tokens = sort_array(collect_list(struct("place", "token")))["token"]
    return (
        salted_join(
            tokens,
            weights,
            ["token"],
            spread=KeyDistribution.from_counts(token_counts, ["token"]),
        )
        .groupBy(*URL_KEYS)
        .agg(
            ordered_tokens.alias("tokens"),
            F.round(1 / (1 + exp(-log_odds)), 6).alias("score"),
        )
    )


def _with_tokens(
    urls: DataFrame, word_counts: DataFrame, seed_words: Sequence[str]
) -> DataFrame:
    """Tokenize each URL's host and path, in that order, dropping URLs without letters."""
    letter_runs = find_all_matches(lower(concat_ws("/", *URL_KEYS)), LETTER_RUN_PATTERN)
    exploded_df = urls.select(*URL_KEYS, posexplode(letter_runs).alias("place", "run"))
    run_counts = checkpoint_to_scratch(exploded_df.groupBy("run").count())
    segmented_df = segment_runs(run_counts.select("run"), word_counts, seed_words)
    ordered_words = sort_array(collect_list(struct("place", "words")))["words"]
    return (
        salted_join(
            exploded_df,
            segmented_df,
            ["run"],
            spread=KeyDistribution.from_counts(run_counts, ["run"]),
        )
        .groupBy(*URL_KEYS)
        .agg(flatten(ordered_words).alias("tokens"))
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the longest matching rule, or null if none matches."""
    rule_matches = (
        when(
            rule.fits(*map(col, URL_KEYS)),
            _string_array_literal([str(rule), rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(str(rule)))
    )
    return coalesce(*rule_matches, lit(None).cast("array<string>"))


def _string_array_literal(values: Sequence[str]) -> Column:
    return lit(list(values)).cast("array<string>")
