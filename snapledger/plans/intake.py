"""Data quality checks on delivered files before integration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from snapledger.analytics import deliveries, duplicates, quality
from snapledger.functions.rows import with_fingerprint
from snapledger.jobs.quarantine import quarantine_addresses, quarantine_lines
from snapledger.operators.dedup import dedup_with_counts
from snapledger.operators.series import get_latest_snapshot
from snapledger.schema import ADDRESS_FIELDS, KEY, KEYS
from snapledger.sources import tables
from snapledger.sources.workspace import create_scratch_workspace


def _read_delivery_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.deliveries(spark, data_dir), tables.delivery_lines(spark, data_dir)


def csv_snapshot_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered records into address fields using each file's own header."""
    return deliveries.parse_deliveries(*_read_delivery_tables(spark, data_dir))


def csv_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid CSV lines and return them with the rejection reason."""
    lines = deliveries.join_headers(*_read_delivery_tables(spark, data_dir))
    quarantined = quarantine_lines(
        lines, create_scratch_workspace(spark, "quarantine").path("lines")
    ).quarantined
    return quarantined.select(
        "line_id", "file_id", "reason", "field_count", "line_text"
    )


def delivery_date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery date as malformed, out of order, a rerun or a new day."""
    return deliveries.check_delivery_dates(*_read_delivery_tables(spark, data_dir))


def csv_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in each delivery: added, missing or reordered columns."""
    return deliveries.detect_schema_drift(*_read_delivery_tables(spark, data_dir))


def validate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid snapshot records and return one row per format rule violation."""
    output = create_scratch_workspace(spark, "quarantine").path("addresses")
    quarantined = quarantine_addresses(
        tables.snapshots(spark, data_dir), output
    ).quarantined
    return quarantined.select(
        "line_id", explode("broken_rules").alias("rule"), "day", KEY
    )


def truncated_file_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of missing addresses per day and department, flagging likely truncation."""
    return quality.count_missing_by_department(tables.snapshots(spark, data_dir))


def field_profile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of each daily snapshot."""
    return quality.profile_fields(tables.snapshots(spark, data_dir))


def commune_register_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the latest snapshot's commune codes against the commune register."""
    latest = get_latest_snapshot(tables.snapshots(spark, data_dir), KEYS)
    return quality.check_against_register(latest, tables.communes(spark, data_dir))


def commune_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a checksum per day and commune."""
    return quality.compute_commune_checksums(tables.snapshots(spark, data_dir))


def dedup_first_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each daily snapshot, keeping the first row per key."""
    deduplicated = dedup_with_counts(tables.snapshots(spark, data_dir), [KEY, "day"])
    return deduplicated.select("day", "line_id", *ADDRESS_FIELDS, "copies")


def row_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change-detection hash of every delivered row."""
    hashed = with_fingerprint(tables.snapshots(spark, data_dir))
    return hashed.select("line_id", "day", KEY, "hash_value")


def duplicate_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate keys by how their rows differ."""
    return duplicates.classify_duplicate_keys(tables.snapshots(spark, data_dir))


def false_updates_from_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spurious updates caused only by the reordering of rows that share a key."""
    return duplicates.find_spurious_updates(tables.snapshots(spark, data_dir))


def near_duplicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly co-located pairs of keys with the same house number in the latest snapshot."""
    return duplicates.near_duplicates(
        get_latest_snapshot(tables.snapshots(spark, data_dir), KEYS)
    )
