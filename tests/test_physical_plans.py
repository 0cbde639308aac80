"""Tests for the Spark physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from snapledger import integrate_day, report
from snapledger.analytics.duplicates import near_duplicates
from snapledger.analytics.estimates import build_content_sketches, overlaps
from snapledger.jobs.restatement import MonthEndDumps
from snapledger.operators.dedup import dedup_by_key
from snapledger.operators.diff import count_differences, detect_changes
from snapledger.operators.replay import state_as_of, versions
from snapledger.operators.sequence import pair_consecutive_changes
from snapledger.operators.series import (
    compute_daily_changes,
    get_latest_snapshot,
    filter_by_day,
)
from snapledger.schema import KEY, KEYS
from snapledger.session import override_settings
from snapledger.sources import tables
from snapledger.sources.bucketed import sorted_bucket_join_settings
from snapledger.sources.store import Store
from snapledger.sources.workspace import checkpoint_to_scratch
from snapledger.streaming.live_table import LiveTable
from tests.support import row_multiset, jan, get_physical_plan


@pytest.fixture(scope="module")
def files(spark, data_root):
    return tables.snapshots(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def changes(spark, data_root):
    return tables.changes(spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def two_days(spark, files, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    for day in (jan(1), jan(2)):
        integrate_day(store, day, filter_by_day(files, day))
    return store


def count_shuffles_by(column, df):
    return len(
        re.findall(rf"Exchange hashpartitioning\({column}#", get_physical_plan(df))
    )


def test_bucketed_snapshot_diff_avoids_shuffle_and_sort(spark, two_days):
    with sorted_bucket_join_settings(spark):
        old_df, new_df = (two_days.snapshot(jan(day), bucketed=True) for day in (1, 2))
        _, join_inputs = get_physical_plan(detect_changes(old_df, new_df, KEYS)).split(
            "SortMergeJoin"
        )
    assert join_inputs.count("Bucketed: true") == 2
    assert "Exchange" not in join_inputs and "Sort " not in join_inputs


def test_report_scans_single_column_once(two_days):
    assert re.findall(
        "ReadSchema: struct<(.*?)>", get_physical_plan(report(two_days))
    ) == ["commune_insee:string"]


def test_dedup_drops_duplicate_keys_before_shuffle(files):
    _, before_shuffle = get_physical_plan(dedup_by_key(files, KEYS)).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle


def test_as_of_date_filter_is_pushed_down_to_scan(changes):
    assert "LessThanOrEqual(day,2025-01-01)" in get_physical_plan(
        state_as_of(changes, KEYS, jan(1))
    )


def test_key_history_operators_shuffle_once(files, changes):
    for result_df in (
        compute_daily_changes(files, KEYS),
        versions(changes, KEYS),
        pair_consecutive_changes(changes, KEYS, ["x"]),
    ):
        assert count_shuffles_by(KEY, result_df) == 1


def test_live_table_read_shuffles_only_patches(spark, changes, tmp_path):
    table = LiveTable(spark, str(tmp_path))
    for _ in range(2):
        table.upsert(changes)
    assert count_shuffles_by("_key", table.read()) == 1
    assert "Bucketed: true" in get_physical_plan(table.read())


def test_count_differences_shuffles_each_input_once_without_sort_aggregate(
    files, changes
):
    counts_df = count_differences([files, changes, files.drop("x")], KEYS)
    assert count_shuffles_by(KEY, counts_df) == 3
    assert "SortAggregate" not in get_physical_plan(counts_df)


def test_report_does_not_use_catalog(two_days):
    assert "spark_catalog" not in get_physical_plan(report(two_days))


def test_near_duplicates_reads_only_materialized_points(files):
    input_files = near_duplicates(get_latest_snapshot(files, KEYS)).inputFiles()
    assert input_files and not set(input_files) & set(files.inputFiles())


def test_sketches_are_compared_in_blocks_across_partitions(files):
    sketches_df = checkpoint_to_scratch(build_content_sketches(files))
    block_overlaps_df = overlaps(sketches_df, block_days=1)
    assert "Broadcast" not in get_physical_plan(block_overlaps_df)
    assert block_overlaps_df.select(spark_partition_id()).distinct().count() > 1
    assert row_multiset(block_overlaps_df) == row_multiset(overlaps(sketches_df))


def test_month_end_dumps_are_published_and_restated_without_shuffle(
    spark, changes, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_on_write(writer, path, **options):
        if path.startswith(dumps.stored.folder.uri):
            plans.append(get_physical_plan(writer._df))
        original_write(writer, path, **options)

    dumps = MonthEndDumps(spark, str(tmp_path / "dumps"))
    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_write)
    with override_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        dumps.publish(changes, as_known_then=True)
        dumps.restate(changes, str(tmp_path / "issued"))
    publish_plan, staging_plan, overwrite_plan = (
        plan for plan in plans if "FileScan" in plan
    )
    assert not re.search("Exchange|Sort", publish_plan + overwrite_plan)
    assert re.search("BroadcastHashJoin .* LeftAnti", staging_plan)
