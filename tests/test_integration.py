"""Tests for daily file integration, including reruns, interruptions and schema evolution."""

import shutil
from functools import reduce

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofmonth, lit

from snapledger import ChangeLog, Store, integrate_day, integrate_days
from snapledger.errors import (
    InvalidDateError,
    MissingDataError,
    OutOfOrderError,
    IncompleteWriteError,
)
from snapledger.functions.rows import with_fingerprint
from snapledger.jobs.integration import DayReport, build_day_reports
from snapledger.jobs.status import build_daily_summary, find_snapshot_mismatches
from snapledger.operators.replay import state_as_of
from snapledger.sources.swap_table import DoubleBufferedTable
from snapledger.sources.workspace import checkpoint_to_scratch
from tests.support import (
    row_multiset,
    read_files_recursively,
    make_df,
    jan,
    local,
    make_change_log,
    table,
)

FILES = {
    1: [("a", "1"), ("b", "1"), (None, "1")],
    2: [("a", "2"), ("c", "1"), (None, "1")],
    3: [("a", "2"), ("c", "1"), (None, "1")],
    5: [("a", "2"), ("b", "1"), (None, "2")],
}


def integrate(store, *days):
    return [
        integrate_day(store, jan(day), table(store.spark, *FILES[day])) for day in days
    ]


def archive(spark, *days):
    daily_dfs = (
        table(spark, *FILES[day]).withColumn("day", lit(jan(day))) for day in days
    )
    return reduce(DataFrame.union, daily_dfs)


def logged(store):
    return row_multiset(
        store.log.read().select(dayofmonth("day"), "operation", "k", "v")
    )


EXPECTED_LOG = row_multiset(
    [
        *((1, "INSERT", key, "1") for key in ("a", "b", None)),
        *((2, "UPDATE", "a", "2"), (2, "DELETE", "b", "1"), (2, "INSERT", "c", "1")),
        *((5, "INSERT", "b", "1"), (5, "DELETE", "c", "1"), (5, "UPDATE", None, "2")),
    ]
)


def stop(*_args):
    raise KeyboardInterrupt


def inject_task_failures(df):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor went away")

    return df.coalesce(2).mapInArrow(fail_on_first_attempt, df.schema)


def test_log_replay_reproduces_every_daily_file(store):
    integrate(store, *FILES)
    assert logged(store) == EXPECTED_LOG
    for day, rows in FILES.items():
        assert row_multiset(
            state_as_of(store.log.read(), ["k"], jan(day))
        ) == row_multiset(rows)
    assert store.latest().columns == ["k", "v", "hash_value"]
    assert find_snapshot_mismatches(store).isEmpty()
    assert row_multiset(build_daily_summary(store)) == row_multiset(
        [
            (jan(1), 3, 0, 0, 3),
            (jan(2), 1, 1, 1, 3),
            (jan(3), 0, 0, 0, 3),
            (jan(5), 1, 1, 1, 3),
        ]
    )


def test_batch_integration_matches_daily_runs_and_is_idempotent(spark, store):
    integrate(store, 1)
    for _ in range(2):
        reports = integrate_days(store, archive(spark, 2, 3, 5))
        assert reports == [
            DayReport(jan(2), 1, 1, 1),
            DayReport(jan(3)),
            DayReport(jan(5), 1, 1, 1),
        ]
        assert logged(store) == EXPECTED_LOG
    assert row_multiset(store.latest().drop("hash_value")) == row_multiset(FILES[5])


def test_corrected_file_overwrites_log_partition(spark, store):
    integrate(store, 1, 2, 2)
    assert integrate_day(store, jan(2), table(spark, *FILES[1])) == DayReport(jan(2))
    assert store.log.read().count() == 3


def test_empty_file_deletes_all_rows_without_resetting_store(spark, store):
    integrate(store, 1)
    assert integrate_day(store, jan(2), table(spark)) == DayReport(jan(2), deletions=3)
    assert integrate(store, 3) == [DayReport(jan(3), insertions=3)]


def test_daily_run_counts_changes_without_reading_log(spark, store, monkeypatch):
    rows_with_duplicates = [
        (None, "1"),
        (None, "2"),
        ("", None),
        ("a", "1"),
        ("a", "1"),
    ]
    daily_rows = [
        [],
        rows_with_duplicates,
        rows_with_duplicates,
        [(None, None), ("a", "1"), ("b", ""), ("c", None)],
        [],
    ]
    with monkeypatch.context() as patch:
        patch.setattr(ChangeLog, "read", None)
        reports = [
            integrate_day(store, jan(day), table(spark, *rows))
            for day, rows in enumerate(daily_rows, start=1)
        ]
    assert reports == [
        DayReport(jan(1)),
        DayReport(jan(2), insertions=3),
        DayReport(jan(3)),
        DayReport(jan(4), insertions=2, deletions=1, updates=1),
        DayReport(jan(5), deletions=4),
    ]
    assert reports == build_day_reports(store.log, store.log.days())


def test_retried_write_task_does_not_double_count_changes(store, monkeypatch):
    original_write = ChangeLog._write_partition
    monkeypatch.setattr(
        ChangeLog,
        "_write_partition",
        lambda log, df, day: original_write(log, inject_task_failures(df), day),
    )
    assert integrate(store, 1, 2) == [
        DayReport(jan(1), insertions=3),
        DayReport(jan(2), 1, 1, 1),
    ]


def test_rejected_file_leaves_store_unchanged(spark, store):
    integrate(store, 2)
    files_before = read_files_recursively(store.root)
    df = table(spark, ("z", "1"))
    for day, input_df, expected_error in [
        ("2025-01-01", df, OutOfOrderError),
        ("2025-1-3", df, InvalidDateError),
        ("2025-01-03", df.drop("k"), MissingDataError),
    ]:
        with pytest.raises(expected_error):
            integrate_day(store, day, input_df)
    assert read_files_recursively(store.root) == files_before


def test_schema_evolution_supports_added_and_dropped_columns(spark, store):
    integrate_day(store, jan(1), table(spark, ("a", "1"), ("b", None), ("c", "1")))
    evolved_df = make_df(
        spark, [("x", "1", "a"), (None, None, "b")], "w string, v string, k string"
    )
    integrate_day(store, jan(2), evolved_df)
    integrate_day(store, jan(3), evolved_df.drop("v"))
    assert row_multiset(
        store.log.read(jan(2)).select("day", "operation", "k", "v", "w")
    ) == row_multiset(
        [
            (jan(2), "UPDATE", "a", "1", "x"),
            (jan(2), "DELETE", "c", "1", None),
            (jan(3), "UPDATE", "a", None, "x"),
        ]
    )


@pytest.mark.parametrize(
    ("part", "step"),
    [
        (DoubleBufferedTable, "_write"),
        (ChangeLog, "_write_partition"),
        (DoubleBufferedTable, "publish"),
    ],
)
def test_run_interrupted_at_any_step_can_be_retried(store, monkeypatch, part, step):
    integrate_days(store, archive(store.spark, 1, 2, 3))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(part, step, stop)
        integrate(store, 5)
    assert row_multiset(store.latest().drop("hash_value")) == row_multiset(
        FILES[5 if step == "publish" else 3]
    )
    integrate(store, 5)
    assert logged(store) == EXPECTED_LOG
    assert find_snapshot_mismatches(store).isEmpty()


def test_task_failures_do_not_drop_or_duplicate_changes(spark, store):
    integrate_days(store, inject_task_failures(archive(spark, 1, 2, 3)))
    integrate_day(store, jan(5), inject_task_failures(table(spark, *FILES[5])))
    assert logged(store) == EXPECTED_LOG
    store.log.write(
        inject_task_failures(checkpoint_to_scratch(store.log.read(jan(5)))), [jan(5)]
    )
    assert logged(store) == EXPECTED_LOG


def test_incomplete_log_write_blocks_reads_and_later_days(store, monkeypatch):
    integrate(store, 1)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ChangeLog, "_write_partition", stop)
        integrate(store, 2)
    with pytest.raises(IncompleteWriteError):
        store.log.read(last=jan(2))
    with pytest.raises(IncompleteWriteError):
        integrate(store, 3)


def test_interrupted_correction_does_not_leave_stale_snapshot(
    spark, store, monkeypatch
):
    integrate(store, 1)
    integrate_day(store, jan(2), table(spark, ("wrong", "file")))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DoubleBufferedTable, "publish", stop)
        integrate(store, 2)
    integrate(store, 5)
    assert logged(store) == EXPECTED_LOG


@pytest.mark.parametrize("loss", ["folder", "file"])
def test_missing_snapshot_is_rebuilt_from_log(store, loss):
    integrate(store, 1, 2)
    if loss == "folder":
        shutil.rmtree(local(store.snapshots.folder))
    else:
        next(
            local(store.snapshots.path(store.snapshots.find())).glob("part-*")
        ).unlink()
    integrate(store, 5)
    assert logged(store) == EXPECTED_LOG


def test_missing_log_partition_causes_snapshot_mismatches(store):
    integrate(store, 1, 2, 3)
    shutil.rmtree(local(store.log.partition(jan(2))))
    assert find_snapshot_mismatches(store).count() == 3


def test_appends_to_externally_written_log(spark, tmp_path):
    external_df = make_change_log(
        spark, *((1, "INSERT", key, value) for key, value in FILES[1])
    )
    external_df = external_df.drop("change_id").withColumn("hash_value", lit("stale"))
    external_df.write.parquet(str(tmp_path / "theirs"), partitionBy="day")
    store = Store(
        spark, str(tmp_path / "ours"), ["k"], log_path=str(tmp_path / "theirs")
    )
    integrate(store, 2, 3, 5)
    assert logged(store) == EXPECTED_LOG
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == EXPECTED_LOG.total()


def test_publishes_latest_snapshot_to_stable_path_for_external_readers(spark, tmp_path):
    store = Store(
        spark, str(tmp_path / "store"), ["k"], latest_path=str(tmp_path / "public")
    )
    for day, rows in FILES.items():
        integrate(store, day)
        published_table = pq.read_table(tmp_path / "public")
        assert published_table.column_names == ["k", "v", "hash_value"]
        assert row_multiset(
            (row["k"], row["v"]) for row in published_table.to_pylist()
        ) == row_multiset(rows)


def test_external_snapshot_is_reused_after_interruption_without_log_replay(
    spark, tmp_path, monkeypatch
):
    log_path = str(tmp_path / "their-log")
    latest_path = str(tmp_path / "their-latest")
    history_df = with_fingerprint(
        make_change_log(spark, (1, "INSERT", "only in the log", "1"))
    )
    history_df.drop("change_id").write.parquet(log_path, partitionBy="day")
    with_fingerprint(table(spark, *FILES[1])).select(
        "hash_value", "v", "k"
    ).write.parquet(latest_path)
    store = Store(
        spark, str(tmp_path / "ours"), ["k"], log_path=log_path, latest_path=latest_path
    )
    first_partition_files = read_files_recursively(store.log.partition(jan(1)))
    monkeypatch.setattr("snapledger.sources.store.final_state", None)
    assert store.latest().count() == 3
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Store, "publish", stop)
        integrate(store, 2)
    assert integrate(store, 2, 2) == [DayReport(jan(2), 1, 1, 1)] * 2
    assert row_multiset(
        spark.read.parquet(latest_path).select("k", "v")
    ) == row_multiset(FILES[2])
    assert read_files_recursively(store.log.partition(jan(1))) == first_partition_files
