"""Reports on the latest snapshot and on historical trends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snapledger.analytics import trends
from snapledger.jobs.publish import publish_typed_table
from snapledger.jobs.report import count_by_department, report, report_folder
from snapledger.operators.replay import state_as_of
from snapledger.operators.series import collect_distinct_days, get_latest_snapshot
from snapledger.plans.integration import create_populated_store
from snapledger.plans.replay import MID_2024
from snapledger.schema import KEYS
from snapledger.sources import tables
from snapledger.sources.datasets import write_dataset
from snapledger.sources.workspace import create_scratch_workspace


def report_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate the latest daily file into a new store and return its report."""
    snapshots = tables.snapshots(spark, data_dir)
    return report(
        create_populated_store(snapshots, collect_distinct_days(snapshots)[-1:])
    )


def report_snapshot_folder(
    spark: SparkSession, data_dir: str, day: date = MID_2024
) -> DataFrame:
    """Report on two standalone datasets: the dump for ``day`` and a third-party export."""
    dump_path = create_scratch_workspace(spark, "report").path("dump")
    write_dataset(state_as_of(tables.changes(spark, data_dir), KEYS, day), dump_path)
    dump_report, export_report = (
        report_folder(spark, path).select(lit(name).alias("dataset"), "*")
        for name, path in (
            ("dump", dump_path),
            ("export", tables.table_path(data_dir, "address_export")),
        )
    )
    return dump_report.union(export_report)


def department_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count addresses and communes per department in the latest snapshot."""
    latest = get_latest_snapshot(tables.snapshots(spark, data_dir), KEYS)
    return count_by_department(latest).orderBy("departement")


def typed_address_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the latest snapshot with typed columns, partitioned by department."""
    latest = get_latest_snapshot(tables.snapshots(spark, data_dir), KEYS)
    return publish_typed_table(
        latest, create_scratch_workspace(spark, "typed").path("table")
    ).drop("commune_insee")


def daily_address_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active and certified addresses per department for every day in the history."""
    return trends.daily_counts(tables.changes(spark, data_dir))


def monthly_department_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the department report for each month end, with rank and growth."""
    return trends.monthly_report(tables.changes(spark, data_dir))


def change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly changes and affected addresses by commune, by department and nationwide."""
    return trends.monthly_rollup(tables.changes(spark, data_dir))


def top_changed_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three communes by updated or deleted addresses per year and department."""
    return trends.busiest_communes(tables.changes(spark, data_dir))


def change_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when a department's change count far exceeded its baseline."""
    return trends.spikes(tables.changes(spark, data_dir))


def storage_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the monthly storage saved by keeping a change log instead of every daily file."""
    return trends.savings(tables.changes(spark, data_dir))
