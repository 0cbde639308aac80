"""Tests for change log replay, checked against a reference that applies changes to a dict."""

import random

import pytest

from snapledger.operators import replay
from snapledger.operators.asof import join_as_of
from tests.support import row_multiset, make_df, jan, make_change_log, table

KEYS = [None, "", *"abcdef"]


@pytest.fixture(scope="module")
def changes():
    choice = random.Random(1).choice
    operations = ["INSERT", "UPDATE", "DELETE"]
    values = [None, "1", "2"]
    return [
        (choice(range(2, 9)), choice(operations), choice(KEYS), choice(values))
        for _ in range(80)
    ]


def reference_replay(changes, as_of_day):
    state = {}
    for day, operation, key, value in sorted(changes, key=lambda change: change[0]):
        if day <= as_of_day:
            state[key] = value
            if operation == "DELETE":
                del state[key]
    return state


@pytest.mark.parametrize("day", [1, 2, 5, 20])
def test_full_and_minimal_logs_replay_to_same_state(spark, changes, day):
    log = make_change_log(spark, *changes)
    expected = row_multiset(reference_replay(changes, day).items())
    assert row_multiset(replay.state_as_of(log.union(log), ["k"], jan(day))) == expected
    assert (
        row_multiset(
            replay.state_as_of(replay.build_minimal_log(log, ["k"]), ["k"], jan(day))
        )
        == expected
    )


def test_apply_changes_matches_full_replay_and_is_idempotent(spark, changes):
    base_df = table(spark, *reference_replay(changes, 7).items())
    new_changes_df = make_change_log(
        spark, *(change for change in changes if change[0] > 7)
    )
    merged_df = replay.apply_changes(base_df, new_changes_df, ["k"])
    assert row_multiset(merged_df) == row_multiset(reference_replay(changes, 8).items())
    assert row_multiset(
        replay.apply_changes(merged_df, new_changes_df, ["k"])
    ) == row_multiset(merged_df)


def test_net_changes_exclude_reverted_changes(spark):
    log = make_change_log(
        spark,
        *((1, "INSERT", key, "1") for key in ("edited back", "restored", "removed")),
        *((2, "UPDATE", key, "2") for key in ("edited back", "removed", "passing")),
        *((3, "DELETE", key, "2") for key in ("restored", "removed", "passing")),
        *((4, "INSERT", key, "1") for key in ("edited back", "restored")),
    )
    assert row_multiset(
        replay.compute_net_changes(log, ["k"], jan(1), jan(4))
    ) == row_multiset([("DELETE", "removed", "1")])
    assert replay.compute_net_changes(log, ["k"], jan(2), jan(2)).isEmpty()


def test_as_of_join_matches_latest_change_on_or_before_request_date(spark):
    log = make_change_log(
        spark,
        (2, "INSERT", "a", "1"),
        (4, "UPDATE", "a", "2"),
        (4, "UPDATE", "a", None),
    ).union(make_change_log(spark, (1, "INSERT", None, "1")))
    expected = {
        ("a", jan(1)): None,
        ("a", jan(2)): ("1",),
        ("a", jan(3)): ("1",),
        ("a", jan(9)): (None,),
        ("a", None): None,
        ("b", jan(3)): None,
        (None, jan(3)): None,
    }
    requests_df = make_df(spark, [*expected] * 2, "k string, as_of date")
    joined_df = join_as_of(requests_df, log, ["k"], "as_of", ["v"])
    assert row_multiset(joined_df) == row_multiset(
        [(*request, match) for request, match in expected.items()] * 2
    )
    distinct_df = join_as_of(requests_df, log, ["k"], "as_of", ["v"], distinct=True)
    assert row_multiset(distinct_df) == row_multiset(
        (*request, match) for request, match in expected.items()
    )
