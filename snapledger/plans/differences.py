"""Plans that diff datasets and consecutive daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.analytics import edits
from snapledger.jobs.compare import (
    compare_folders,
    differing_rows,
    diff_rows_with_schema_drift,
)
from snapledger.operators.diff import transitions_to_changes, is_changed
from snapledger.operators.series import (
    compute_daily_changes,
    compute_daily_transitions,
    filter_latest_day,
)
from snapledger.schema import ADDRESS_FIELDS, KEY, KEYS, POSITION_FIELDS
from snapledger.sources import tables
from snapledger.sources.datasets import write_dataset
from snapledger.sources.workspace import create_scratch_workspace


def diff_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes from the replica to the latest snapshot, using the replica's stored hashes."""
    old_path = tables.table_path(data_dir, "address_replica")
    new_path = create_scratch_workspace(spark, "diff").path("latest")
    write_dataset(filter_latest_day(tables.snapshots(spark, data_dir)), new_path)
    return compare_folders(spark, [old_path, new_path]).select(
        "insertions", "deletions", "updates"
    )


def diff_rows_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row-level changes from the replica to the latest snapshot without relying on hashes."""
    latest_snapshot = filter_latest_day(tables.snapshots(spark, data_dir))
    changes = differing_rows(tables.replica(spark, data_dir), latest_snapshot)
    return write_dataset(
        changes, create_scratch_workspace(spark, "diff").path("changes")
    )


def diff_across_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes from the latest snapshot to a third-party export with a different schema."""
    latest_snapshot = filter_latest_day(tables.snapshots(spark, data_dir))
    return diff_rows_with_schema_drift(latest_snapshot, tables.export(spark, data_dir))


def diff_by_key_and_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily changes using a composite key, so each position has its own history."""
    return compute_daily_changes(tables.snapshots(spark, data_dir), [KEY, "position"])


def diff_ignoring_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily changes, excluding updates that only affect position fields."""
    snapshots = tables.snapshots(spark, data_dir)
    compared_fields = [name for name in ADDRESS_FIELDS if name not in POSITION_FIELDS]
    transitions = compute_daily_transitions(
        snapshots, KEYS, ADDRESS_FIELDS, first_load=False
    )
    return transitions_to_changes(
        transitions.filter(is_changed(compared_fields)), leading=["day"]
    )


def diff_field_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field changed between consecutive daily snapshots."""
    return edits.field_edits(tables.snapshots(spark, data_dir))


def fingerprint_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits between daily snapshots that go undetected due to fingerprint collisions."""
    return edits.find_fingerprint_collisions(tables.snapshots(spark, data_dir))


def parcel_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return address-to-parcel links added or removed between consecutive daily snapshots."""
    return edits.diff_parcel_links(tables.snapshots(spark, data_dir))
