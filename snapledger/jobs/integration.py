"""Ingest daily full extracts into the change log and the latest snapshot."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, lit

from snapledger.days import parse_day
from snapledger.errors import InvalidDateError, MissingDataError, OutOfOrderError
from snapledger.functions.rows import operation_counts, quoted, with_fingerprint
from snapledger.operators.dedup import dedup_by_key
from snapledger.operators.diff import detect_changes
from snapledger.operators.series import (
    compute_daily_changes,
    collect_distinct_days,
    filter_by_day,
)
from snapledger.schema import INSERT, escape_reserved_columns, content_columns
from snapledger.sources.bucketed import sorted_bucket_join_settings
from snapledger.sources.changelog import ChangeLog
from snapledger.sources.csv_files import parse_lines
from snapledger.sources.store import Store
from snapledger.sources.swap_table import TableVersion

logger = logging.getLogger(__name__)

SnapshotValidator = Callable[[DataFrame, DataFrame], None]


@dataclass(frozen=True)
class DayReport:
    """Change counts by operation for one day of the log."""

    day: date
    insertions: int = 0
    deletions: int = 0
    updates: int = 0

    def __str__(self) -> str:
        return (
            f"{self.day}: {self.insertions} insertions, {self.deletions} deletions, "
            f"{self.updates} updates"
        )


@dataclass(frozen=True)
class DeliveryResult:
    """The outcome of a delivered file: its report if accepted, or the rejection reason."""

    file_id: int
    report: DayReport | None = None
    refusal: str | None = None


def build_day_reports(
    log: ChangeLog, days: Sequence[date], observation: Observation | None = None
) -> list[DayReport]:
    """Count the stored changes for each day, reading only the ``operation`` column.

    For a single day, pass the write's ``observation`` of ``operation_counts`` to skip the read.
    """
    if observation:
        (day,) = days
        return [DayReport(day, **observation.get)]
    counts = (
        log.read(min(days), max(days)).groupBy("day").agg(*operation_counts()).collect()
    )
    reports_by_day = {row.day: DayReport(**row.asDict()) for row in counts}
    return [reports_by_day.get(day, DayReport(day)) for day in days]


def prepare_snapshot(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a full extract, keeping the first row per key, and add ``hash_value``."""
    df = escape_reserved_columns(df, keys)
    if missing := [key for key in keys if key not in df.columns]:
        raise MissingDataError(f"the file has no column {', '.join(missing)}")
    return with_fingerprint(
        dedup_by_key(df, keys).select(*map(quoted, content_columns(df)))
    )


def integrate_day(
    store: Store,
    day: date | str,
    df: DataFrame,
    validator: SnapshotValidator | None = None,
) -> DayReport:
    """Log the diff between the extract for ``day`` and the previous snapshot, then publish it.

    The latest day can be rerun to complete an interrupted run or to load a corrected file.
    Earlier and malformed dates are rejected. The file is also rejected if ``validator``, called
    with the previous and new snapshots, raises. A rejection leaves the log and the latest snapshot
    unchanged.

    The file is read once and shuffled once, for deduplication. The snapshots are then merge-joined
    on their sorted buckets, so the diff shuffles and sorts only the changed rows.
    """
    day = parse_day(day)
    base_day = _validate_append_order(store.log, [day])
    staged = _stage_snapshot(store, df, day, base_day)
    current = store.snapshots.read(staged, bucketed=True)
    if base_day is None:
        changes = current.select(lit(INSERT).alias("operation"), "*")
    else:
        previous = store.snapshot(base_day, bucketed=True)
        if validator:
            validator(previous, current)
        changes = detect_changes(previous, current, store.keys, store.compared)
    with sorted_bucket_join_settings(store.spark):
        return _commit(store, changes.withColumn("day", lit(day)), [day], staged)[0]


def integrate_days(store: Store, df: DataFrame) -> list[DayReport]:
    """Ingest several full extracts, identified by the ``day`` column, in one pass.

    Equivalent to calling ``integrate_day`` for each day, but only the last snapshot is written.
    """
    days = collect_distinct_days(df)
    if len(days) < 2:
        return [integrate_day(store, day, filter_by_day(df, day)) for day in days]
    base_day = _validate_append_order(store.log, days)
    staged = _stage_snapshot(store, filter_by_day(df, days[-1]), days[-1], base_day)
    df, snapshot_days = escape_reserved_columns(df, store.keys, own=["day"]), days
    if base_day is not None:
        base = (
            store.snapshot(base_day).drop("hash_value").withColumn("day", lit(base_day))
        )
        df, snapshot_days = base.unionByName(df, allowMissingColumns=True), [
            base_day,
            *days,
        ]
    changes = compute_daily_changes(df, store.keys, store.strict, snapshot_days).filter(
        col("day") >= days[0]
    )
    return _commit(store, with_fingerprint(changes), days, staged)


def integrate_delivered_files(
    store: Store, deliveries: DataFrame, lines: DataFrame
) -> list[DeliveryResult]:
    """Ingest CSV files one at a time in arrival order, parsing each with its own header.

    ``deliveries`` has one row per daily file, so it is small enough to collect. ``lines`` holds the
    file contents. A file with a malformed or out-of-order date is rejected without stopping the
    others. Blank and misquoted lines are skipped.
    """
    results = []
    for file in sorted(
        deliveries.collect(), key=lambda file: (file.received_at, file.file_id)
    ):
        file_lines = lines.filter(col("file_id") == file.file_id)
        try:
            day = parse_day(file.day_text)
            report = integrate_day(
                store, day, parse_lines(file_lines, [file.header_text])
            )
        except (InvalidDateError, OutOfOrderError) as error:
            logger.warning("Refused %s: %s", file.file_name, error)
            results.append(DeliveryResult(file.file_id, refusal=str(error)))
        else:
            results.append(DeliveryResult(file.file_id, report))
    return results


def _validate_append_order(log: ChangeLog, days: Sequence[date]) -> date | None:
    """Check that ``days`` would form the end of the log, and return the preceding logged day."""
    logged_days = log.days()
    if later_days := [day for day in logged_days if day > days[0] and day not in days]:
        raise OutOfOrderError(
            f"{days[0]} precedes {later_days[-1]}, which is integrated already"
        )
    log.require_writable(days)
    return max((day for day in logged_days if day < days[0]), default=None)


def _stage_snapshot(
    store: Store, df: DataFrame, day: date, base_day: date | None
) -> TableVersion:
    snapshot = prepare_snapshot(df, store.keys)
    store.adopt()
    base_version = store.snapshots.find(base_day.isoformat()) if base_day else None
    return store.snapshots.stage(snapshot, day.isoformat(), keep=base_version)


def _commit(
    store: Store, changes: DataFrame, days: Sequence[date], snapshot: TableVersion
) -> list[DayReport]:
    """Write the changes to the log, then publish the staged snapshot.

    Existing snapshots for ``days`` are unpublished first so they never conflict with the log.
    """
    store.snapshots.withdraw(*(day.isoformat() for day in days))
    # Observed metrics cannot be grouped, so multi-day counts are read back from the log.
    observation = Observation() if len(days) == 1 else None
    store.log.write(
        changes.observe(observation, *operation_counts()) if observation else changes,
        days,
    )
    store.publish(snapshot)
    reports = build_day_reports(store.log, days, observation)
    for report in reports:
        logger.info("Integrated %s", report)
    return reports
