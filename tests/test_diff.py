"""Tests for deduplication and change detection between tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.functions.rows import with_fingerprint
from snapledger.operators.dedup import dedup_by_key
from snapledger.operators.diff import count_differences, detect_changes
from tests.support import row_multiset, make_df, table

values = st.sampled_from([None, "", "a"])
two_key_tables = st.dictionaries(st.tuples(values, values), values)


@settings(max_examples=12, deadline=None, database=None, derandomize=True)
@given(old=two_key_tables, new=two_key_tables)
def test_detected_changes_match_per_key_comparison(spark, old, new):
    def to_df(values_by_key):
        rows = [(*key, value) for key, value in values_by_key.items()]
        return make_df(spark, rows, "k1 string, k2 string, v string")

    expected = [
        *(("INSERT", *key, new[key]) for key in new.keys() - old.keys()),
        *(("DELETE", *key, old[key]) for key in old.keys() - new.keys()),
        *(
            ("UPDATE", *key, new[key])
            for key in old.keys() & new.keys()
            if old[key] != new[key]
        ),
    ]
    changes_df = detect_changes(
        to_df(old), to_df(new).select("v", "k2", "k1"), ["k1", "k2"]
    )
    assert row_multiset(changes_df) == row_multiset(expected)


@pytest.mark.parametrize("partitions", [1, 5])
def test_dedup_result_is_independent_of_partitioning(spark, partitions):
    df = table(spark, ("a", "3"), ("a", "1"), (None, "2"), ("a", "2"), (None, None))
    assert row_multiset(
        dedup_by_key(df.repartition(partitions), ["k"])
    ) == row_multiset([("a", "1"), (None, None)])


@pytest.mark.parametrize(
    ("was", "became"), [(("x", None), (None, "x")), (("a||b", None), ("a", "b"))]
)
def test_only_column_comparison_detects_updates_when_fingerprints_collide(
    spark, was, became
):
    old_df, new_df = (
        with_fingerprint(
            make_df(spark, [("1", *row)], "k string, name string, note string")
        )
        for row in (was, became)
    )
    assert detect_changes(old_df, new_df, ["k"], compared=["hash_value"]).isEmpty()
    assert detect_changes(old_df, new_df, ["k"]).first().operation == "UPDATE"


def test_counts_differences_for_every_dataset_pair(spark):
    datasets = [
        table(spark, ("a", "1"), ("b", "1"), (None, "1")),
        table(spark, ("a", "2"), ("a", "2"), (None, "1")),
        table(spark, ("a", "1"), ("b", "2"), ("c", "1")),
    ]
    assert row_multiset(count_differences(datasets, ["k"])) == row_multiset(
        [(0, 1, 3, 2, 0, 1, 1), (0, 2, 3, 3, 1, 1, 1), (1, 2, 2, 3, 2, 1, 1)]
    )


def test_empty_datasets_have_zero_differences(spark):
    counts_df = count_differences([table(spark), table(spark)], ["k"])
    assert row_multiset(counts_df) == row_multiset([(0, 1, 0, 0, 0, 0, 0)])
