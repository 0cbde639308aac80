"""Readers for the tables in a data directory, each stored as ``<name>.parquet``.

Explicit schemas avoid a schema inference job per read and fix the order of the address fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger import schema


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def _read(spark: SparkSession, data_dir: str, table_name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(table_path(data_dir, table_name))


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily full snapshots, parsed into fields but not deduplicated."""
    return _read(spark, data_dir, "address_snapshots", schema.SNAPSHOTS_DDL)


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the historical change log, including duplicate, late-arriving and corrected rows."""
    return _read(spark, data_dir, "address_changes", schema.CHANGES_DDL)


def replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a consumer's replica of the latest snapshot."""
    return _read(spark, data_dir, "address_replica", schema.REPLICA_DDL)


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read another publisher's export, inferring its schema."""
    return spark.read.parquet(table_path(data_dir, "address_export"))


def lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the point-in-time address lookup requests."""
    return _read(spark, data_dir, "address_lookups", schema.LOOKUPS_DDL)


def communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reference table of communes and their mergers."""
    return _read(spark, data_dir, "communes", schema.COMMUNES_DDL)


def deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per delivered CSV file, with its header and raw date string."""
    return _read(spark, data_dir, "csv_files", schema.DELIVERIES_DDL)


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unparsed lines of the delivered files."""
    return _read(spark, data_dir, "csv_lines", schema.DELIVERY_LINES_DDL)
