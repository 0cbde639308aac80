"""Change log maintenance and audits. Plans that modify the log operate on a stored copy."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapledger.analytics import audits
from snapledger.jobs import maintenance
from snapledger.schema import ADDRESS_FIELDS
from snapledger.sources import tables
from snapledger.sources.store import Store
from snapledger.sources.workspace import create_scratch_workspace

_CHANGE_COLUMNS = ("day", "operation", *ADDRESS_FIELDS, "hash_value")


def log_range_extract(
    spark: SparkSession,
    data_dir: str,
    first: str = "2024-03-01",
    last: str = "2024-03-31",
) -> DataFrame:
    """Extract the changes in a date range so a downstream consumer can catch up."""
    workspace = create_scratch_workspace(spark, "extract")
    log = maintenance.import_log(tables.changes(spark, data_dir), workspace.path("log"))
    extract = maintenance.extract_range(log, first, last, workspace.path("extract"))
    return extract.select("change_id", *_CHANGE_COLUMNS, "written_at")


def log_retention_rebase(
    spark: SparkSession, data_dir: str, day: str = "2024-01-01"
) -> DataFrame:
    """Compact history up to ``day`` into an initial load and delete the expired partitions."""
    workspace = create_scratch_workspace(spark, "retention")
    log = maintenance.import_log(
        tables.changes(spark, data_dir).distinct(), workspace.path("log")
    )
    for partition in maintenance.rebase_log(log, day):
        workspace.remove(partition)
    return log.read().select("change_id", *_CHANGE_COLUMNS)


def log_compact_to_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the log to one net change per address and month."""
    output = create_scratch_workspace(spark, "compact").path("months")
    monthly_changes = maintenance.compact_to_months(
        tables.changes(spark, data_dir), output
    )
    return monthly_changes.select("month_end", "operation", *ADDRESS_FIELDS)


def log_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a minimal log with the same daily states, leaving the corrupt log untouched."""
    output = create_scratch_workspace(spark, "repair").path("log")
    repaired_log = maintenance.repair_log(tables.changes(spark, data_dir), output)
    return repaired_log.read().select(*_CHANGE_COLUMNS)


def revert_bad_day(
    spark: SparkSession, data_dir: str, day: date | str = "2024-09-17"
) -> DataFrame:
    """Return the changes that revert a faulty release, either logged or flagged as ``conflict``."""
    workspace = create_scratch_workspace(spark, "revert")
    store = Store(spark, workspace.path("store"))
    maintenance.import_log(tables.changes(spark, data_dir), store.log.folder.uri)
    reversal = maintenance.revert_day(store, day, workspace.path("review"))
    logged, conflicts = (
        df.select("operation", *ADDRESS_FIELDS, lit(is_conflict).alias("conflict"))
        for df, is_conflict in ((reversal.logged, False), (reversal.conflicts, True))
    )
    return logged.unionByName(conflicts)


def log_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log rows that a valid sequence of daily integrations could not have produced."""
    return audits.find_sequence_violations(tables.changes(spark, data_dir))


def stored_hash_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find log and replica rows whose stored hash differs from the recomputed fingerprint."""
    log_mismatches, replica_mismatches = (
        audits.find_hash_mismatches(df, id_column).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name, df, id_column in (
            ("address_changes", tables.changes(spark, data_dir), "change_id"),
            ("address_replica", tables.replica(spark, data_dir), "row_id"),
        )
    )
    return log_mismatches.unionByName(replica_mismatches)


def reconcile_replica_with_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each replica key as current, stale, edited, deleted, unknown or missing."""
    return audits.reconcile(
        tables.replica(spark, data_dir), tables.changes(spark, data_dir)
    )


def change_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample changes deterministically per department and operation for manual review."""
    return audits.audit_sample(tables.changes(spark, data_dir))
