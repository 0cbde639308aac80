"""Tests for exact deduplication: block IDs must match if and only if the texts match."""

from itertools import product

import duckdb
import pytest

from snapledger.llm import exact_dedup, plans, plans_sql
from snapledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm import brute_force
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_prose,
    collect_rows,
    with_clashing_columns,
)
from tests.support import row_multiset

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def test_sample_groups_match_brute_force_and_sql(spark, sample_dir):
    expected = brute_force.exact_duplicate_groups(collect_rows(spark, sample_dir))
    table = duckdb.read_parquet(f"{sample_dir}/documents.parquet")
    sql_rows = table.query("documents", plans_sql.EXACT_DUPLICATE_GROUPS).fetchall()
    assert (
        row_multiset(plans.exact_duplicate_groups(spark, sample_dir))
        == row_multiset(expected)
        == row_multiset(sql_rows)
    )


@pytest.mark.parametrize("buckets", [1, exact_dedup.BUCKETS])
@pytest.mark.usefixtures("low_hot_key_limit")
def test_handles_skewed_blocks_and_bucket_collisions(spark, monkeypatch, buckets):
    monkeypatch.setattr(exact_dedup, "BUCKETS", buckets)
    texts = [
        "".join(letters) for size in range(7) for letters in product("aAb", repeat=size)
    ]
    rows = list(enumerate([*texts, "É", "é", "a\n", "a\r\n", "😀a", "😀A"]))
    actual = find_exact_duplicates(documents(spark, rows), block_chars=2).select(
        *RESULT_COLUMNS
    )
    assert row_multiset(actual) == row_multiset(
        row[:4] for row in brute_force.exact_duplicate_groups(rows)
    )


def test_deduplicates_edge_case_rows_to_one_row_per_text(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, LONG_TEXT.upper()),
        (2, LONG_TEXT + "!"),
        (None, generate_prose("repeated")),
        (3, "x"),
        (3, "X"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    assert row_multiset(
        find_exact_duplicates(docs, 50_000).select(*RESULT_COLUMNS)
    ) == row_multiset(
        [
            *[(901, 902, 2, False), (902, 902, 2, True), (903, 903, 1, True)],
            *[(1, 904, 2, False), (904, 904, 2, True), (2, 2, 1, True)],
            *[(905, 905, 3, True), (None, 905, 3, False), (None, None, 1, True)],
            *[(3, 3, 2, True), (3, 3, 2, False)],
        ]
    )
    deduplicated = drop_exact_duplicates(docs, 50_000)
    assert deduplicated.columns == docs.columns
    assert row_multiset(deduplicated.select("doc_id")) == row_multiset(
        (n,) for n in (902, 903, 904, 905, None, 2, 3)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
