"""Tests for month-end dump scan counts and restatement edge cases."""

from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col, spark_partition_id

from snapledger.days import month_ends
from snapledger.jobs.restatement import MonthEndDumps
from snapledger.operators.prefilter import MAX_BROADCAST_KEYS_CONF
from snapledger.operators.replay import build_month_end_dumps, build_month_end_states
from snapledger.operators.skew import HOT_ROWS_SETTING
from snapledger.session import FOLDERS_PER_TASK, override_settings
from tests.support import (
    row_multiset,
    read_files_recursively,
    make_df,
    jan,
    get_physical_plan,
    capture_write_plans,
)

DECEMBER, JANUARY, FEBRUARY, MARCH = month_ends(date(2024, 12, 1), date(2025, 3, 1))
DDL = "change_id long, day date, written_at timestamp_ntz, operation string, k string, "


def make_duplicated_log(spark, *rows, fields="v string, w string"):
    """Build a change log from (day, write date, operation, k, *fields), duplicating every row."""
    log_rows = [
        (change_id, day, datetime.combine(write_date, time.min), *rest)
        for change_id, (day, write_date, *rest) in enumerate(rows)
    ]
    return make_df(spark, log_rows * 2, DDL + fields)


def test_dumps_share_scans_across_months_and_limit_months_per_task(spark):
    days = month_ends(jan(1), date(2026, 1, 1))
    log = make_duplicated_log(
        spark,
        (jan(1), jan(1), "INSERT", None, "1", None),
        *((day, day, "UPDATE", "a", str(day), None) for day in days[2::5]),
    )
    dumps_df = build_month_end_dumps(log, ["k"], col("day"), days)
    assert get_physical_plan(dumps_df).count("FileScan") == 3
    assert row_multiset(dumps_df) == row_multiset(
        build_month_end_states(log, ["k"], col("day"), days[-1])
    )
    days_by_task = (
        dumps_df.select(spark_partition_id().alias("task"), "day")
        .distinct()
        .groupBy("task")
    )
    assert (
        max(row["count"] for row in days_by_task.count().collect()) <= FOLDERS_PER_TASK
    )


def test_restate_rescans_only_stale_dumps_once_to_diff_and_once_to_rewrite(
    spark, tmp_path
):
    log = make_duplicated_log(
        spark,
        (jan(1), jan(1), "INSERT", "a", "1", None),
        (FEBRUARY, MARCH, "UPDATE", "a", "2", None),
        (MARCH, MARCH, "INSERT", "b", "1", None),
    )
    dumps = MonthEndDumps(spark, str(tmp_path / "dumps"), ["k"])
    dumps.publish(log, as_known_then=True)
    with capture_write_plans(spark) as plans:
        dumps.restate(log, str(tmp_path / "issued"))
    partition_paths = map(dumps.stored.partition, (JANUARY, FEBRUARY, MARCH))
    assert ["".join(plans).count(path) for path in partition_paths] == [1, 3, 1]


@pytest.mark.parametrize(
    "limits", [{}, {MAX_BROADCAST_KEYS_CONF: "1", HOT_ROWS_SETTING: "4"}]
)
def test_restate_handles_null_keys_shifted_values_duplicates_and_missing_dump(
    spark, tmp_path, limits
):
    initial_changes = [
        (jan(1), jan(1), "INSERT", key, "x", None)
        for key in (None, "", "gone", "sound")
    ]
    initial_changes += [
        (MARCH, MARCH, "UPDATE", key, "y", None) for key in (None, "", "gone")
    ]
    late_changes = [
        (jan(2), MARCH, "UPDATE", None, None, "x"),
        (FEBRUARY, MARCH, "UPDATE", "", "x", ""),
        (FEBRUARY, MARCH, "DELETE", "gone", None, None),
        (DECEMBER, MARCH, "INSERT", "brief", None, None),
        (jan(1), MARCH, "DELETE", "brief", None, None),
    ]
    dumps = MonthEndDumps(spark, str(tmp_path / "dumps"), ["k"])
    log = make_duplicated_log(spark, *initial_changes, *late_changes)
    dumps.publish(make_duplicated_log(spark, *initial_changes))
    original_march_files = read_files_recursively(dumps.stored.partition(MARCH))
    with override_settings(spark, limits):
        corrections_df = dumps.restate(log, str(tmp_path / "issued"))
    assert row_multiset(corrections_df.drop("issue")) == row_multiset(
        [
            (DECEMBER, "INSERT", "brief", None, None),
            (JANUARY, "UPDATE", None, None, "x"),
            (FEBRUARY, "UPDATE", None, None, "x"),
            (FEBRUARY, "UPDATE", "", "x", ""),
            (FEBRUARY, "DELETE", "gone", "x", None),
        ]
    )
    assert row_multiset(
        dumps.stored.read().select("day", "k", "v", "w")
    ) == row_multiset(build_month_end_states(log, ["k"], col("day"), MARCH))
    assert read_files_recursively(dumps.stored.partition(MARCH)) == original_march_files


def test_restate_detects_null_position_change_in_array(spark, tmp_path):
    log = make_duplicated_log(
        spark,
        (jan(1), jan(1), "INSERT", "a", ["x", None]),
        (jan(2), MARCH, "UPDATE", "a", [None, "x"]),
        fields="v array<string>",
    )
    dumps = MonthEndDumps(spark, str(tmp_path / "dumps"), ["k"])
    dumps.publish(log, as_known_then=True)
    corrections_df = dumps.restate(log, str(tmp_path / "issued"))
    assert row_multiset(corrections_df) == row_multiset(
        [(JANUARY, "UPDATE", "a", [None, "x"], 1)]
    )
