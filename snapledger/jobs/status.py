"""Summarize a store and reconcile its change log with its latest snapshot."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from snapledger.errors import MissingDataError
from snapledger.functions.rows import operation_counts, with_fingerprint
from snapledger.operators.diff import detect_changes
from snapledger.operators.replay import final_state, compute_state_transitions
from snapledger.operators.totals import compute_running_totals
from snapledger.sources.store import Store

_SUMMARY_DDL = (
    "day date, insertions bigint, deletions bigint, updates bigint, addresses bigint"
)


def build_daily_summary(store: Store) -> DataFrame:
    """Return each ingested day's change counts and its number of ``addresses`` after replay."""
    days = store.log.days()
    if not days:
        return store.spark.createDataFrame([], _SUMMARY_DDL)
    changes = store.log.read(last=days[-1])
    transitions = compute_state_transitions(changes, store.keys, store.keys)
    row_counts = compute_running_totals(transitions, [], {}, lit(days[-1]))
    return (
        store.spark.createDataFrame(pa.table({"day": days}))
        .join(changes.groupBy("day").agg(*operation_counts()), "day", "left")
        .join(row_counts, "day", "left")
        .select(
            "day", "insertions", "deletions", "updates", col("rows").alias("addresses")
        )
        .fillna(0)
    )


def find_snapshot_mismatches(store: Store) -> DataFrame:
    """Return the changes needed to turn a full log replay into the latest snapshot.

    The result is empty for a consistent store. Any rows indicate that log files were lost or
    modified after being written.
    """
    days = store.log.days()
    latest_version = store.snapshots.find(days[-1].isoformat()) if days else None
    if latest_version is None:
        raise MissingDataError(
            "the store has no latest snapshot to check its log against"
        )
    replayed = with_fingerprint(final_state(store.log.read(last=days[-1]), store.keys))
    snapshot = store.snapshots.read(latest_version, bucketed=True)
    return detect_changes(replayed, snapshot, store.keys, store.compared)
