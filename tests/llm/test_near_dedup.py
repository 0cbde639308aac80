"""Tests that MinHash deduplication matches exact set comparison, even with oversized buckets."""

import random

import numpy as np
import pytest

from snapledger.llm import linking, minhash, plans
from snapledger.llm.linking import spanning_forest
from snapledger.llm.minhash import MinHashConfig
from snapledger.llm.near_dedup import near_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    edited,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force.near_duplicate_groups(collect_rows(spark, sample_dir))
    assert row_multiset(plans.near_duplicate_groups(spark, sample_dir)) == row_multiset(
        expected
    )


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    def make_text(prefix, start, stop):
        return " ".join(f"{prefix}{n}" for n in range(start, stop))

    rows = [
        (1, make_text("a", 0, 104)),
        (2, make_text("a", 0, 89)),
        (3, make_text("b", 0, 104)),
        (4, make_text("b", 0, 88)),
    ]
    rows += [
        (10 + step, make_text("c", 8 * step, 104 + 8 * step)) for step in range(20)
    ]
    rows += [(5, "Two\x0bwords"), (6, "two  WORDS"), (7, "two\u00a0words")]
    actual = dict(
        near_duplicates(documents(spark, rows))
        .select("doc_id", "component_id")
        .collect()
    )
    assert actual == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 7} | dict.fromkeys(
        range(10, 30), 10
    )


@pytest.mark.usefixtures("low_hot_key_limit")
def test_splitting_large_buckets_into_blocks_preserves_groups(spark):
    rng = random.Random(1)
    original = generate_prose("crowd", 150)
    passage = generate_prose("passage", 90)
    variants = [
        edited(original, *rng.sample(range(150), rng.randint(1, 3))) for _ in range(150)
    ]
    extended = [f"{text} and more" for text in variants[::5]]
    prefixed = [
        f"{passage} {generate_prose(n, rng.randint(4, 25))}" for n in range(120)
    ]
    rows = list(
        enumerate([*variants, *extended, *prefixed, *[generate_prose("copied")] * 100])
    )
    actual = near_duplicates(
        documents(spark, rows), MinHashConfig(block_size=12)
    ).select(*RESULT_COLUMNS)
    expected = brute_force.near_duplicate_groups(rows)
    assert 50 < sum(kept for *_, kept in expected) < 250
    assert row_multiset(actual) == row_multiset(expected)


def test_comparison_count_is_linear_for_variants_and_templated_pages(
    spark, monkeypatch
):
    rng = random.Random(2)
    original = generate_prose("original", 150)
    template = generate_prose("template", 200)
    variants = [edited(original, *rng.sample(range(150), 2)) for _ in range(400)]
    pages = [
        f"{template} page{n} {generate_prose(n, rng.randint(20, 120))}"
        for n in range(400)
    ]
    tile_row_counts = []
    original_search = linking.search_tiles

    def search_spy(tiles, compare):
        tile_row_counts.append(tiles.count())
        return original_search(tiles, compare)

    monkeypatch.setattr(linking, "search_tiles", search_spy)
    docs = documents(spark, enumerate([*variants, original, *pages]))
    actual = near_duplicates(docs, MinHashConfig(block_size=16)).select(
        "doc_id", "component_id"
    )
    assert row_multiset(actual) == row_multiset(
        (n, 0 if n <= 400 else n) for n in range(801)
    )
    assert sum(tile_row_counts) < 801


def test_groups_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (906, edited(LONG_TEXT, -1)),
        (None, generate_prose("repeated")),
        (907, LONG_TEXT[:200_000]),
    ]
    actual = near_duplicates(with_clashing_columns(documents(spark, rows)))
    assert row_multiset(
        actual.select("doc_id", "n_rows", "component_id", "kept")
    ) == row_multiset(
        [
            *((n, 1, n, True) for n in (901, 902, 903, 904, 907, None)),
            *[(906, 1, 904, False), (905, 2, 905, True), (None, 1, 905, False)],
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).isEmpty()


def test_fully_connected_tile_needs_one_comparison_per_spanning_edge():
    compared = []
    edges = spanning_forest(
        500, lambda _, others: compared.extend(others) or others >= 0
    )
    assert len(list(edges)) == len(compared) == 499


def test_overlap_counts_are_exact_when_computed_in_chunks(monkeypatch):
    monkeypatch.setattr(minhash, "MATRIX_CELLS", 50)
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(-60, 60, 40)) for _ in range(9)]
    expected = np.array(
        [[len(np.intersect1d(left, right)) for right in sets] for left in sets]
    )
    assert (minhash._count_pairwise_overlaps(sets) == expected)[
        ~np.eye(9, dtype=bool)
    ].all()
