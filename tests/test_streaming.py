"""Tests that streaming results are unaffected by arrival order, batching and crash recovery."""

import random
from datetime import datetime, timedelta

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from snapledger import ChangeLog, Store
from snapledger.jobs.maintenance import rebase_log
from snapledger.operators import skew
from snapledger.plans import streams_sql
from snapledger.plans.integration import read_logged_changes
from snapledger.schema import ADDRESS_FIELDS, CHANGES_DDL, LOOKUPS_DDL, SNAPSHOTS_DDL
from snapledger.streaming import alerts, monitors
from snapledger.streaming.integration import start_integration
from snapledger.streaming.live_table import (
    LiveReport,
    LiveTable,
    start_live_report,
    start_live_table,
)
from snapledger.streaming.runner import read_landing_stream
from snapledger.streaming.upserts import UpsertTable
from tests.awkward_tables import FILE_DAYS
from tests.support import (
    address,
    make_address_log,
    assert_matches_sql,
    row_multiset,
    read_files_recursively,
    make_df,
    jan,
    get_physical_plan,
)
from tests.test_integration import EXPECTED_LOG, FILES, logged

PARTS = 4

pytestmark = pytest.mark.usefixtures("low_hot_key_limit")


@pytest.fixture
def land(awkward_dir, tmp_path):
    """Return a helper that writes shuffled table parts to simulate late and duplicate rows."""

    def write_parts(table_name, parts):
        source = pq.read_table(awkward_dir / f"{table_name}.parquet")
        indices = random.Random(2).sample(range(len(source)), len(source))
        (tmp_path / table_name).mkdir(exist_ok=True)
        for part in parts:
            pq.write_table(
                source.take(indices[part::PARTS]),
                tmp_path / table_name / f"{part}.parquet",
            )
        return str(tmp_path / table_name)

    return write_parts


@pytest.fixture
def changes(spark, land):
    return lambda parts: read_landing_stream(
        spark, land("address_changes", parts), CHANGES_DDL, 1
    )


def delete_last_commit(output_dir):
    """Simulate a crash between writing a batch's output and committing it, forcing a replay."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def append_input_file(df, input_dir):
    df.coalesce(1).write.mode("append").parquet(str(input_dir))


def raise_storage_error(*_args):
    raise OSError("the storage went away")


def test_live_table_is_correct_after_patches_compaction_and_batch_replay(
    spark, awkward_dir, tmp_path, changes
):
    table = LiveTable(spark, str(tmp_path / "out"), max_patches=2)
    start_live_table(changes([0, 1]), table).awaitTermination()
    delete_last_commit(tmp_path / "out")
    start_live_table(changes([2, 3]), table).awaitTermination()
    result_df = table.read().select("change_id", "day", *ADDRESS_FIELDS)
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_LATEST_STATE)


def test_live_report_counts_retried_batch_exactly_once(
    spark, awkward_dir, tmp_path, changes, monkeypatch
):
    report = LiveReport(spark, str(tmp_path / "out"))
    for parts in ([0, 1], [2, 3]):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(LiveTable, "upsert", raise_storage_error)
            start_live_report(changes(parts), report).awaitTermination()
        start_live_report(changes([]), report).awaitTermination()
    assert_matches_sql(report.read(), awkward_dir, streams_sql.STREAM_DEPARTMENT_REPORT)


@pytest.mark.parametrize(
    ("monitor", "query"),
    [
        (monitors.WeeklyCounts, streams_sql.STREAM_WEEKLY_CHANGE_COUNTS),
        (monitors.EditSessions, streams_sql.STREAM_EDIT_SESSIONS),
    ],
    ids=["weeks", "sessions"],
)
def test_monitors_count_late_rows_and_ignore_duplicates(
    spark, awkward_dir, tmp_path, changes, monitor, query
):
    report = monitor(spark, str(tmp_path / "out"))
    report.start(changes([0, 1])).awaitTermination()
    delete_last_commit(tmp_path / "out")
    report.start(changes([2, 3])).awaitTermination()
    assert_matches_sql(report.read(), awkward_dir, query)

    base_files = read_files_recursively(tmp_path / "out" / "base")
    new_change_df = make_address_log(
        spark, (jan(1), "INSERT", address("a", commune_insee="99999"))
    )
    append_input_file(
        new_change_df.withColumn("change_id", lit(10**12)), tmp_path / "address_changes"
    )
    report.start(changes([])).awaitTermination()
    assert read_files_recursively(tmp_path / "out" / "base") == base_files
    assert spark.read.parquet(str(max((tmp_path / "out").glob("patch-*")))).count() == 1


def test_small_upserts_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"], ["version"], max_patches=2)
    table.upsert(spark.range(20_000).selectExpr("md5(string(id)) AS k", "0 AS version"))
    base_files = read_files_recursively(tmp_path / "base")
    for version in range(1, 5):
        table.upsert(
            batch_df := make_df(spark, [(None, version)], "k string, version int")
        )
    assert read_files_recursively(tmp_path / "base") == base_files
    assert row_multiset(table.stored_for(batch_df)) == row_multiset([(None, 4)])
    assert "SelectedBucketsCount: 1 out of 8" in get_physical_plan(
        table.stored_for(batch_df)
    )
    assert table.read().count() == 20_001


def test_alerts_are_written_exactly_once_in_any_arrival_order(
    spark, awkward_dir, tmp_path, land
):
    def run_alerts(lookup_parts, change_parts):
        input_dirs = land("address_lookups", lookup_parts), land(
            "address_changes", change_parts
        )
        alerts.start_alerts(
            spark, *input_dirs, str(tmp_path / "out")
        ).awaitTermination()

    run_alerts([0, 1, 2], [0])
    delete_last_commit(tmp_path / "out")
    run_alerts([], [1, 2, 3])
    run_alerts([3], [])
    result_df = alerts.read_alerts(spark, str(tmp_path / "out"))
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_OUTDATED_LOOKUPS)


def test_alerts_detect_key_that_becomes_hot_after_first_run(
    spark, tmp_path, monkeypatch
):
    lookups_dir, changes_dir, output_dir = (
        tmp_path / name for name in ("lookups", "changes", "out")
    )
    lookups_dir.mkdir()
    append_input_file(
        make_address_log(spark, (jan(8), "UPDATE", address("a"))), changes_dir
    )
    alerts.start_alerts(
        spark, str(lookups_dir), str(changes_dir), str(output_dir)
    ).awaitTermination()

    spreads = []
    original_measure = skew.measure_spread
    monkeypatch.setattr(
        skew,
        "measure_spread",
        lambda *args: spreads.append(original_measure(*args)) or spreads[-1],
    )
    timestamps = [
        datetime(2025, 1, 8) - timedelta(hours=offset) for offset in range(200)
    ]
    append_input_file(
        make_df(
            spark, [(n, "a", None, ts) for n, ts in enumerate(timestamps)], LOOKUPS_DDL
        ),
        lookups_dir,
    )
    alerts.start_alerts(
        spark, str(lookups_dir), str(changes_dir), str(output_dir)
    ).awaitTermination()
    assert any(spread.hot_keys for spread in spreads)
    alerts_df = alerts.read_alerts(spark, str(output_dir)).select("lookup_id")
    assert row_multiset(alerts_df) == row_multiset((hours,) for hours in range(1, 169))


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Return a helper that writes (day, k, v) input rows and runs the integration stream."""

    def write_and_integrate(*rows):
        ddl = "day date, k string, v string"
        if rows:
            append_input_file(
                make_df(spark, [(jan(day), *rest) for day, *rest in rows], ddl),
                tmp_path / "landing",
            )
        stream_df = read_landing_stream(spark, str(tmp_path / "landing"), ddl)
        start_integration(stream_df, store).awaitTermination()

    return write_and_integrate


def get_snapshot_rows(day):
    return [(day, *row) for row in FILES[day]]


def test_split_snapshot_logs_no_false_deletes_after_crash(store, deliver, monkeypatch):
    deliver(*get_snapshot_rows(1), *get_snapshot_rows(2)[:2])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(ChangeLog, "_write_partition", raise_storage_error)
        deliver(
            *get_snapshot_rows(2)[2:],
            (2, "a", "a later repeat"),
            *get_snapshot_rows(3),
            *get_snapshot_rows(5),
        )
    deliver()
    assert logged(store) == EXPECTED_LOG


def test_late_snapshot_is_backfilled_or_quarantined_without_blocking(
    spark, store, deliver, tmp_path
):
    deliver(*get_snapshot_rows(1), *get_snapshot_rows(3))
    deliver(*get_snapshot_rows(2), *get_snapshot_rows(5))
    assert logged(store) == EXPECTED_LOG
    rebase_log(store.log, jan(5), store.keys)
    deliver((4, "too", "old"), (6, "z", "1"))
    assert store.log.days() == [jan(5), jan(6)]
    assert spark.read.parquet(f"{store.root}/set-aside").first()[:3] == (
        "too",
        "old",
        jan(4),
    )


def test_snapshot_integration_is_independent_of_batch_boundaries(
    spark, awkward_dir, tmp_path
):
    snapshots = pq.read_table(awkward_dir / "address_snapshots.parquet")
    store = Store(spark, str(tmp_path / "out"))
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for days in (FILE_DAYS[:1], FILE_DAYS[1:3], FILE_DAYS[3:]):
        for day in days:
            pq.write_table(
                snapshots.filter(pc.field("day") == day), landing_dir / f"{day}.parquet"
            )
        stream_df = read_landing_stream(spark, str(landing_dir), SNAPSHOTS_DDL)
        start_integration(stream_df, store).awaitTermination()
        delete_last_commit(tmp_path / "out")
    result_df = read_logged_changes(store.log)
    assert_matches_sql(result_df, awkward_dir, streams_sql.STREAM_INTEGRATE_SNAPSHOTS)
