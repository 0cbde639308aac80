"""Streaming queries over the input tables.

Each table is landed in two phases. The stream processes the first, stops, then resumes from its
checkpoint to process the second, simulating a scheduled job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year
from pyspark.sql.streaming import StreamingQuery

from snapledger.operators.totals import last_day
from snapledger.plans.integration import read_logged_changes
from snapledger.schema import ADDRESS_FIELDS, CHANGES_DDL, SNAPSHOTS_DDL
from snapledger.sources import tables
from snapledger.sources.store import Store
from snapledger.sources.workspace import create_scratch_workspace
from snapledger.streaming import alerts, live_table, monitors
from snapledger.streaming.integration import start_integration
from snapledger.streaming.runner import read_landing_stream

SECOND_WAVE_YEAR = 2024


def _run_in_two_phases(
    inputs: Mapping[str, tuple[DataFrame, Column]], start: Callable[[], StreamingQuery]
) -> None:
    """Land the input data in two phases, running the query to completion after each.

    ``inputs`` maps each landing path to its rows and a predicate selecting the second phase.
    """
    for is_second_phase in (False, True):
        for landing_path, (rows, phase_predicate) in inputs.items():
            rows.filter(phase_predicate == is_second_phase).write.mode(
                "append"
            ).parquet(landing_path)
        start().awaitTermination()


def _split_by_arrival_year(
    rows: DataFrame, arrival_column: str
) -> tuple[DataFrame, Column]:
    return rows, year(arrival_column) >= SECOND_WAVE_YEAR


def _stream_changes(
    spark: SparkSession, data_dir: str, start: Callable[[DataFrame], StreamingQuery]
) -> None:
    landing_path = create_scratch_workspace(spark, "landing").path("changes")
    _run_in_two_phases(
        {
            landing_path: _split_by_arrival_year(
                tables.changes(spark, data_dir), "written_at"
            )
        },
        lambda: start(read_landing_stream(spark, landing_path, CHANGES_DDL)),
    )


def stream_integrate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the backlog of daily files, then the latest file, and return the change log."""
    workspace = create_scratch_workspace(spark, "stream")
    snapshots = tables.snapshots(spark, data_dir)
    landing_path = workspace.path("landing")
    store = Store(spark, workspace.path("store"))
    _run_in_two_phases(
        {landing_path: (snapshots, col("day") == last_day(snapshots))},
        lambda: start_integration(
            read_landing_stream(spark, landing_path, SNAPSHOTS_DDL), store
        ),
    )
    return read_logged_changes(store.log)


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all changes into the live address table and return its final state."""
    table = live_table.LiveTable(
        spark, create_scratch_workspace(spark, "stream").path("table")
    )
    _stream_changes(
        spark, data_dir, lambda changes: live_table.start_live_table(changes, table)
    )
    return table.read().select("change_id", "day", *ADDRESS_FIELDS)


def stream_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all changes into the live department report and return its final state."""
    report = live_table.LiveReport(
        spark, create_scratch_workspace(spark, "stream").path("report")
    )
    _stream_changes(
        spark, data_dir, lambda changes: live_table.start_live_report(changes, report)
    )
    return report.read()


def stream_weekly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed changes and late arrivals per week, department and operation."""
    counts = monitors.WeeklyCounts(
        spark, create_scratch_workspace(spark, "stream").path("report")
    )
    _stream_changes(spark, data_dir, counts.start)
    return counts.read()


def stream_edit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each commune's streamed changes into edit sessions."""
    sessions = monitors.EditSessions(
        spark, create_scratch_workspace(spark, "stream").path("report")
    )
    _stream_changes(spark, data_dir, sessions.start)
    return sessions.read()


def stream_outdated_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed lookups to the changes that made their results stale within a week."""
    workspace = create_scratch_workspace(spark, "stream")
    lookups_path, changes_path, alerts_path = map(
        workspace.path, ("lookups", "changes", "alerts")
    )
    _run_in_two_phases(
        {
            lookups_path: _split_by_arrival_year(
                tables.lookups(spark, data_dir), "requested_at"
            ),
            changes_path: _split_by_arrival_year(
                tables.changes(spark, data_dir), "written_at"
            ),
        },
        lambda: alerts.start_alerts(spark, lookups_path, changes_path, alerts_path),
    )
    return alerts.read_alerts(spark, alerts_path)
