"""Tests for jobs that modify or read a stored change log, including recovery from interruptions."""

from datetime import date, datetime, time

import pytest
from pyspark.sql.functions import col

from snapledger import ChangeLog, Checkpoints, Store, integrate_day, recompute
from snapledger.errors import (
    InvalidDateError,
    MissingDataError,
    OutOfOrderError,
    UnsafeOutputError,
)
from snapledger.jobs import recompute as recompute_job
from snapledger.jobs.maintenance import backfill_day, import_log, rebase_log, revert_day
from snapledger.jobs.replica import refresh_replica, store_replica
from snapledger.jobs.restatement import MonthEndDumps
from snapledger.jobs.status import find_snapshot_mismatches
from snapledger.operators.replay import state_as_of
from snapledger.sources.swap_table import DoubleBufferedTable
from tests.support import (
    row_multiset,
    read_files_recursively,
    make_df,
    jan,
    local,
    make_change_log,
    table,
)
from tests.test_integration import EXPECTED_LOG, FILES, integrate, logged, stop

CHANGES = [
    *((1, "INSERT", key, "1") for key in ("a", "b", "c", None)),
    *((2, "UPDATE", "a", "2"), (2, "DELETE", "b", "1"), (2, "UPDATE", None, "2")),
    *((3, "DELETE", "c", "1"), (3, "INSERT", "d", "1")),
    (5, "UPDATE", "a", "3"),
]
STATE_ON_3 = row_multiset([("a", "2"), (None, "2"), ("d", "1")])
STATE_ON_5 = row_multiset([("a", "3"), (None, "2"), ("d", "1")])


@pytest.fixture
def log(spark, tmp_path):
    return import_log(make_change_log(spark, *CHANGES), str(tmp_path / "log"))


def state(log, day):
    return row_multiset(state_as_of(log.read(), ["k"], jan(day)))


def test_recompute_overwrites_previous_dump_and_reports_replay_counts(log, tmp_path):
    output_path = str(tmp_path / "dump")
    dump = recompute(log, "2025-01-04", output_path, ["k"])
    assert (dump.replayed, dump.addresses) == (
        {"DELETE": 2, "INSERT": 5, "UPDATE": 2},
        3,
    )
    assert row_multiset(dump.rows) == STATE_ON_3

    empty_dump = recompute(log, "2024-12-31", output_path, ["k"])
    assert "No change" in str(empty_dump)
    assert log.spark.read.parquet(output_path).isEmpty()


def test_recompute_rejects_invalid_date_and_output_path_inside_log(log, tmp_path):
    with pytest.raises(InvalidDateError):
        recompute(log, "yesterday", str(tmp_path / "dump"), ["k"])
    with pytest.raises(UnsafeOutputError):
        recompute(log, jan(1), log.partition(jan(5)), ["k"])


def test_checkpoints_resume_after_interruption_and_skip_covered_partitions(
    log, tmp_path, monkeypatch
):
    checkpoints = Checkpoints(log, str(tmp_path / "dumps"), ["k"])
    checkpoints.ensure([jan(2)])
    first_checkpoint_files = read_files_recursively(
        tmp_path / "dumps" / "as_of=2025-01-02"
    )
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(recompute_job, "write_dataset", stop)
        checkpoints.ensure([jan(2), jan(4)])

    # Corrupt the log partitions covered by the checkpoint so that any read of them fails.
    for day in (1, 2):
        for part_file in local(log.partition(jan(day))).glob("part-*"):
            part_file.write_text("unreadable")
    checkpoints.ensure([jan(2), jan(4)])
    assert (
        read_files_recursively(tmp_path / "dumps" / "as_of=2025-01-02")
        == first_checkpoint_files
    )
    dump = recompute(log, jan(6), str(tmp_path / "dump"), ["k"], checkpoints)
    assert (dump.replayed, row_multiset(dump.rows)) == ({"UPDATE": 1}, STATE_ON_5)


def test_backfill_invalidates_later_checkpoints(spark, store, tmp_path):
    integrate(store, 1, 5)
    checkpoints = Checkpoints(store.log, str(tmp_path / "dumps"), ["k"])
    checkpoints.ensure([jan(1), jan(3)])
    backfill_day(store, jan(2), table(spark, *FILES[2]))
    assert checkpoints.days() == [jan(1)]
    assert row_multiset(checkpoints.rebuild(jan(4))[0]) == row_multiset(FILES[2])
    checkpoints.ensure([jan(3)])
    assert row_multiset(checkpoints.read([jan(3)]).drop("as_of")) == row_multiset(
        FILES[2]
    )


def test_recompute_rejects_compacted_day_unless_checkpointed(log, tmp_path):
    output_path = str(tmp_path / "dump")
    state_on_1 = state(log, 1)
    checkpoints = Checkpoints(log, str(tmp_path / "dumps"), ["k"])
    checkpoints.ensure([jan(1)])
    rebase_log(log, jan(3), ["k"])
    for optional_checkpoints in (None, checkpoints):
        with pytest.raises(MissingDataError, match="retained"):
            recompute(log, jan(2), output_path, ["k"], optional_checkpoints)
    assert (
        row_multiset(recompute(log, jan(1), output_path, ["k"], checkpoints).rows)
        == state_on_1
    )
    assert (
        row_multiset(recompute(log, jan(5), output_path, ["k"], checkpoints).rows)
        == STATE_ON_5
    )


@pytest.mark.parametrize("stopped", [False, True])
def test_rebase_preserves_later_states(log, monkeypatch, stopped):
    later_partition_files = read_files_recursively(log.partition(jan(5)))
    if stopped:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(ChangeLog, "_write_partition", stop)
            rebase_log(log, jan(3), ["k"])
    expired_partitions = rebase_log(log, jan(3), ["k"])

    assert expired_partitions == [log.partition(jan(1)), log.partition(jan(2))]
    assert log.days() == [jan(3), jan(5)]
    assert (state(log, 3), state(log, 5)) == (STATE_ON_3, STATE_ON_5)
    assert read_files_recursively(log.partition(jan(5))) == later_partition_files
    files_before_rerun = read_files_recursively(log.folder)
    assert rebase_log(log, jan(3), ["k"]) == expired_partitions
    assert read_files_recursively(log.folder) == files_before_rerun


def test_revert_skips_keys_with_later_changes(spark, log, tmp_path):
    store = Store(spark, str(tmp_path), ["k"])
    review_path = str(tmp_path / "review")
    partitions_before = [
        read_files_recursively(log.partition(day)) for day in log.days()
    ]
    reversal = revert_day(store, jan(2), review_path)
    assert reversal.day == jan(6)
    assert row_multiset(reversal.conflicts) == row_multiset([("UPDATE", "a", "1")])
    assert state(log, 6) == row_multiset(
        [("a", "3"), ("b", "1"), (None, "1"), ("d", "1")]
    )
    assert [
        read_files_recursively(log.partition(day)) for day in log.days()[:-1]
    ] == partitions_before
    with pytest.raises(OutOfOrderError):
        revert_day(store, jan(3), review_path, on_day=jan(6))


@pytest.mark.parametrize(
    ("part", "step"),
    [(ChangeLog, "_write_partition"), (DoubleBufferedTable, "publish")],
)
def test_resumed_revert_assigns_new_ids_publishes_snapshot_and_is_idempotent(
    spark, store, tmp_path, monkeypatch, part, step
):
    changes_df = make_change_log(spark, *CHANGES).withColumn(
        "written_at", col("day").cast("timestamp_ntz")
    )
    import_log(changes_df, store.log.folder.uri)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(part, step, stop)
        revert_day(store, jan(2), str(tmp_path / "review"))
    appended_rows = revert_day(store, jan(2), str(tmp_path / "review")).logged.collect()
    assert len({row.change_id for row in appended_rows}) == 2
    assert all(
        row.change_id >= len(CHANGES) and row.written_at.date() > jan(5)
        for row in appended_rows
    )
    assert find_snapshot_mismatches(store).isEmpty()

    files_before_rerun = read_files_recursively(tmp_path)
    rerun_result = revert_day(store, jan(2), str(tmp_path / "review"))
    assert (rerun_result.day, row_multiset(rerun_result.conflicts)) == (
        jan(6),
        row_multiset([("UPDATE", "a", "1")]),
    )
    assert read_files_recursively(tmp_path) == files_before_rerun


@pytest.mark.parametrize("order", [(2, 3, 5, 1), (1, 3, 5, 2), (1, 2, 3, 5)])
def test_backfill_matches_in_order_integration(spark, store, order):
    *on_time_days, late_day = order
    integrate(store, *on_time_days)
    backfill_day(store, jan(late_day), table(spark, *FILES[late_day]))
    assert logged(store) == EXPECTED_LOG


def test_interrupted_backfill_resumes_without_modifying_other_partitions(
    spark, store, monkeypatch
):
    integrate(store, 1, 3, 5)
    unaffected_partitions = [
        read_files_recursively(store.log.partition(jan(day))) for day in (1, 5)
    ]
    original_write = ChangeLog._write_partition
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            ChangeLog, "_write_partition", lambda *args: stop(original_write(*args))
        )
        backfill_day(store, jan(2), table(spark, *FILES[2]))
    backfill_day(store, jan(2), table(spark, *FILES[2]))
    assert logged(store) == EXPECTED_LOG
    assert [
        read_files_recursively(store.log.partition(jan(day))) for day in (1, 5)
    ] == unaffected_partitions


def test_replica_refresh_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    initial_rows = [("a", "local edit"), ("c", "1"), (None, "2")]
    replica = store_replica(table(spark, *initial_rows), str(tmp_path), jan(2), ["k"])
    changes_df = make_change_log(spark, *CHANGES)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(DoubleBufferedTable, "publish", stop)
        refresh_replica(replica, changes_df, ["k"])
    assert row_multiset(replica.read().drop("origin")) == row_multiset(initial_rows)

    assert refresh_replica(replica, changes_df, ["k"]) == jan(5)
    assert row_multiset(replica.read().drop("origin")) == STATE_ON_5
    files_before_rerun = read_files_recursively(tmp_path)
    assert refresh_replica(replica, changes_df, ["k"]) == jan(5)
    assert read_files_recursively(tmp_path) == files_before_rerun


def test_second_refresh_applies_late_and_corrected_changes(spark, tmp_path):
    replica = store_replica(table(spark), str(tmp_path), "2024-12-31", ["k"])
    refresh_replica(replica, make_change_log(spark, *CHANGES), ["k"])
    late_changes = [
        (4, "DELETE", "d", "1"),
        (5, "UPDATE", "a", "corrected"),
        (1, "UPDATE", None, "outdated"),
    ]
    assert refresh_replica(
        replica, make_change_log(spark, *CHANGES, *late_changes), ["k"]
    ) == jan(5)
    assert row_multiset(replica.read().drop("origin")) == row_multiset(
        [("a", "corrected"), (None, "2")]
    )


def test_second_refresh_applies_overwritten_partition_without_change_ids(
    spark, store, tmp_path
):
    replica = store_replica(
        table(spark), str(tmp_path / "replica"), "2024-12-31", ["k"]
    )
    integrate(store, 1)
    integrate_day(store, jan(2), table(spark, ("wrong", "file")))
    refresh_replica(replica, store.log.read(), ["k"])
    integrate(store, 2)
    refresh_replica(replica, store.log.read(), ["k"])
    assert row_multiset(replica.read().select("k", "v")) == row_multiset(FILES[2])


def test_restates_only_stale_dumps_and_preserves_all_corrections(
    spark, tmp_path, monkeypatch
):
    def make_log_with(*late_changes):
        rows = [(jan(5), "INSERT", "a", "1"), (jan(5), "INSERT", None, "1")]
        rows += [(date(2025, 3, 1), "UPDATE", "a", "3")]
        timestamped_rows = [
            (*row, datetime.combine(row[0], time.max)) for row in rows
        ] + list(late_changes)
        ddl = (
            "change_id long, day date, operation string, k string, v string, "
            "written_at timestamp_ntz"
        )
        return make_df(
            spark,
            [(change_id, *row) for change_id, row in enumerate(timestamped_rows)],
            ddl,
        )

    dumps = MonthEndDumps(spark, str(tmp_path / "dumps"), ["k"])
    output_path = str(tmp_path / "issued")
    february_end = date(2025, 2, 28)
    march_end = date(2025, 3, 31)
    late_update = (jan(31), "UPDATE", "a", "2", datetime(2025, 2, 1))
    dumps.publish(make_log_with(late_update), as_known_then=True)
    unaffected_partitions = [
        read_files_recursively(dumps.stored.partition(day))
        for day in (february_end, march_end)
    ]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ChangeLog, "_write_partition", stop)
        dumps.restate(make_log_with(late_update), output_path)
    first_corrections = [(jan(31), "UPDATE", "a", "2", 1)]
    assert row_multiset(
        dumps.restate(make_log_with(late_update), output_path)
    ) == row_multiset(first_corrections)
    assert [
        read_files_recursively(dumps.stored.partition(day))
        for day in (february_end, march_end)
    ] == unaffected_partitions

    files_before_rerun = read_files_recursively(tmp_path)
    dumps.publish(make_log_with(late_update), as_known_then=True)
    assert row_multiset(
        dumps.restate(make_log_with(late_update), output_path)
    ) == row_multiset(first_corrections)
    assert read_files_recursively(tmp_path) == files_before_rerun

    late_delete = (february_end, "DELETE", None, "1", datetime(2025, 6, 1))
    second_corrections = [
        (day, "DELETE", None, "1", 2) for day in (february_end, march_end)
    ]
    assert row_multiset(
        dumps.restate(make_log_with(late_update, late_delete), output_path)
    ) == row_multiset(first_corrections + second_corrections)
    assert row_multiset(dumps.stored.read().select("day", "k", "v")) == row_multiset(
        [
            (jan(31), "a", "2"),
            (jan(31), None, "1"),
            (february_end, "a", "2"),
            (march_end, "a", "3"),
        ]
    )


def test_recompute_runs_incrementally_from_earlier_dump(log, tmp_path):
    base_dump = (jan(2), recompute(log, jan(2), str(tmp_path / "2"), ["k"]).path)
    dump = recompute(log, jan(5), str(tmp_path / "5"), ["k"], earlier=base_dump)
    assert (sum(dump.replayed.values()), row_multiset(dump.rows)) == (3, STATE_ON_5)
    with pytest.raises(OutOfOrderError):
        recompute(log, jan(1), str(tmp_path / "1"), ["k"], earlier=base_dump)


def test_recompute_counts_rows_without_rereading_output(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        recompute_job, "write_dataset", lambda df, path: df.write.parquet(path)
    )
    inserts = [(2, "INSERT", key, None) for key in (None, None, "", "a")]
    deletes = [
        (3, "DELETE", None, None),
        (4, "DELETE", "", None),
        (4, "DELETE", "a", None),
    ]
    changes_df = make_change_log(spark, *inserts, *deletes)
    log = import_log(changes_df.union(changes_df), str(tmp_path / "log"))
    base_dump = None
    row_counts = []
    for day in map(jan, range(1, 6)):
        dump = recompute(log, day, str(tmp_path / str(day)), ["k"], earlier=base_dump)
        base_dump = (day, dump.path)
        row_counts.append((dump.addresses, spark.read.parquet(dump.path).count()))
    assert row_counts == [(0, 0), (3, 3), (2, 2), (0, 0), (0, 0)]
