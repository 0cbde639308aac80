"""Plans for historical analysis of addresses, streets and communes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.analytics import bursts, edits, history, identity
from snapledger.operators.series import get_latest_snapshot
from snapledger.schema import KEYS
from snapledger.sources import tables


def address_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's first and last change, change counts per operation and days active."""
    return history.lifecycles(tables.changes(spark, data_dir))


def deleted_then_restored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that were deleted and later restored."""
    return history.absences(tables.changes(spark, data_dir))


def flapping_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that repeatedly revert to their previous content."""
    return history.flapping(tables.changes(spark, data_dir))


def field_change_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count updates per field and month."""
    return edits.count_monthly_field_edits(tables.changes(spark, data_dir))


def silent_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each source updates an address without refreshing its edit date."""
    return edits.count_undated_edits(tables.changes(spark, data_dir))


def street_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find street renames, distinguishing them from spelling changes."""
    return edits.find_street_renames(tables.changes(spark, data_dir))


def position_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that moved an address by more than 100 metres."""
    return edits.long_moves(tables.changes(spark, data_dir))


def rekeyed_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delete/insert pairs that represent the same address under a new key."""
    return identity.rekeyings(tables.changes(spark, data_dir))


def address_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each key an entity ID that is stable across key changes and reissued identifiers."""
    return identity.identities(tables.changes(spark, data_dir))


def parcel_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group current addresses into sites based on shared land parcels."""
    return identity.sites(get_latest_snapshot(tables.snapshots(spark, data_dir), KEYS))


def commune_successor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report address counts by final successor commune after resolving merger chains."""
    latest_snapshot = get_latest_snapshot(tables.snapshots(spark, data_dir), KEYS)
    return identity.resolve_commune_successors(
        tables.communes(spark, data_dir), latest_snapshot
    )


def change_burst_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bulk edits in the change log and report the cause, scope and size of each."""
    return bursts.bulk_edits(tables.changes(spark, data_dir))
