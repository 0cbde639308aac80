"""Change log maintenance: import, extract, repair, compact, rebase, revert and backfill."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    lit,
    localtimestamp,
    monotonically_increasing_id,
)

from snapledger.days import parse_day
from snapledger.errors import OutOfOrderError
from snapledger.functions.rows import is_live, with_fingerprint
from snapledger.jobs.integration import (
    DayReport,
    prepare_snapshot,
    build_day_reports,
    integrate_day,
)
from snapledger.operators.diff import detect_changes
from snapledger.operators.replay import (
    apply_changes,
    get_latest_changes,
    build_minimal_log,
    build_revert_changes,
)
from snapledger.operators.series import collect_distinct_days
from snapledger.schema import INSERT, KEYS
from snapledger.sources.changelog import ChangeLog
from snapledger.sources.datasets import (
    check_no_path_overlap,
    write_dataset,
    write_partitioned,
)
from snapledger.sources.store import Store
from snapledger.sources.workspace import checkpoint_to_scratch

logger = logging.getLogger(__name__)

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class RevertResult:
    """The compensating changes logged on ``day``, and the conflicts that need review."""

    day: date
    logged: DataFrame
    conflicts: DataFrame


def import_log(changes: DataFrame, path: str) -> ChangeLog:
    """Write ``changes`` unmodified to a new log partitioned by day."""
    log = ChangeLog(changes.sparkSession, path)
    log.require_new()
    log.write(changes, collect_distinct_days(changes))
    return log


def extract_range(
    log: ChangeLog, start: date | str, end: date | str, output: str
) -> DataFrame:
    """Export the changes from ``start`` to ``end`` inclusive, dropping duplicate rows."""
    start, end = parse_day(start), parse_day(end)
    log.require_retained(start)
    check_no_path_overlap(log.spark, output, log.folder)
    return write_dataset(log.read(start, end).distinct(), output)


def repair_log(changes: DataFrame, path: str, keys: Sequence[str] = KEYS) -> ChangeLog:
    """Write a minimal log with the same daily states and recomputed hashes to a new directory.

    The damaged log is not modified. Switch to the new log after this function returns.
    """
    repaired = ChangeLog(changes.sparkSession, path)
    repaired.require_new()
    repaired.write(
        with_fingerprint(build_minimal_log(changes, keys)),
        collect_distinct_days(changes),
    )
    return repaired


def compact_to_months(
    changes: DataFrame, output: str, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Write one net change per key and month, partitioned by ``month_end``."""
    monthly = build_minimal_log(changes, keys, F.last_day("day")).withColumnRenamed(
        "day", "month_end"
    )
    return write_partitioned(monthly, output, "month_end")


def rebase_log(
    log: ChangeLog, day: date | str, keys: Sequence[str] = KEYS
) -> list[str]:
    """Compact all history through ``day`` into an initial load on that day.

    Returns the expired partitions, which the log no longer reads. Deleting them is irreversible,
    so it is left to the caller or to the storage lifecycle policy.
    """
    day = parse_day(day)
    log.resume()
    if day > log.retained_from():
        state = get_latest_changes(log.read(last=day), keys).filter(is_live())
        initial_load = state.withColumns({"operation": lit(INSERT), "day": lit(day)})
        log.start_at(day, initial_load)
    expired = log.expired_partitions()
    logger.info(
        "The log starts on %s; %d partitions expired", log.retained_from(), len(expired)
    )
    return expired


def revert_day(
    store: Store,
    bad_day: date | str,
    review_output: str,
    on_day: date | str | None = None,
) -> RevertResult:
    """Revert ``bad_day`` by appending compensating changes, and publish the new snapshot.

    Existing history is preserved. Keys modified after ``bad_day`` are skipped and written to
    ``review_output``. ``on_day`` defaults to the day after the last logged day and may be later.
    The operation is idempotent: a rerun completes an interrupted run and is otherwise a no-op.
    """
    log, bad_day = store.log, parse_day(bad_day)
    log.require_retained(bad_day - ONE_DAY)
    check_no_path_overlap(log.spark, review_output, log.folder)
    days = log.days()
    on_day = log.reverted_on(bad_day) or _resolve_next_day(
        max(days, default=bad_day), on_day
    )
    base_day = max((day for day in days if day < on_day), default=bad_day)
    history = log.read(last=base_day)
    revert_changes = checkpoint_to_scratch(
        build_revert_changes(history, store.keys, bad_day)
    )
    conflicts = revert_changes.filter("conflict").drop("conflict")
    if on_day not in days:
        conflicts = write_dataset(conflicts, review_output)
        revertible = with_fingerprint(
            revert_changes.filter("NOT conflict").drop("conflict")
        )
        store.adopt()
        log.write(
            _add_audit_columns(revertible, history).withColumn("day", lit(on_day)),
            [on_day],
            bad_day,
        )
    logged_changes = log.read(on_day, on_day)
    if on_day >= max(days, default=on_day) and not store.snapshots.find(
        on_day.isoformat()
    ):
        snapshot = apply_changes(store.snapshot(base_day), logged_changes, store.keys)
        store.publish(store.snapshots.stage(snapshot, on_day.isoformat()))
    return RevertResult(on_day, logged_changes, conflicts)


def _resolve_next_day(last_day: date, requested_day: date | str | None) -> date:
    day = last_day + ONE_DAY if requested_day is None else parse_day(requested_day)
    if day <= last_day:
        raise OutOfOrderError(
            f"the log already reaches {last_day}, so {day} cannot be added"
        )
    return day


def _add_audit_columns(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``change_id`` (above all existing ids) and ``written_at`` (UTC) if the log has them."""
    if "change_id" in history.columns:
        max_id = history.agg(F.max("change_id")).first()[0] or 0
        changes = changes.withColumn(
            "change_id", monotonically_increasing_id() + max_id + 1
        )
    if "written_at" in history.columns:
        now = convert_timezone(None, lit("UTC"), localtimestamp())
        changes = changes.withColumn("written_at", now)
    return changes


def backfill_day(store: Store, day: date | str, df: DataFrame) -> list[DayReport]:
    """Backfill a missing day, or correct an existing one, from its full extract.

    That day and the next logged day are rewritten together; all other days are unchanged. The
    adjacent snapshots come from the store, so their source files are not needed.
    """
    day = parse_day(day)
    store.log.resume()
    store.log.require_retained(day)
    next_day = min(
        (log_day for log_day in store.log.days() if log_day > day), default=None
    )
    if next_day is None:
        return [integrate_day(store, day, df)]

    def diff_snapshots(old: DataFrame, new: DataFrame, change_day: date) -> DataFrame:
        changes = detect_changes(old, new, store.keys, store.compared)
        return changes.withColumn("day", lit(change_day))

    snapshot = prepare_snapshot(df, store.keys)
    store.adopt()
    day_changes = diff_snapshots(store.snapshot(day - ONE_DAY), snapshot, day)
    next_day_changes = diff_snapshots(
        snapshot, store.snapshot(next_day, bucketed=True), next_day
    )
    store.snapshots.withdraw(day.isoformat())
    store.log.rewrite(
        day_changes.unionByName(next_day_changes, allowMissingColumns=True),
        [day, next_day],
    )
    return build_day_reports(store.log, [day, next_day])
