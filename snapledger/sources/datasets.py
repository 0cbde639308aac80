"""Helpers for the Parquet datasets that jobs read and write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapledger.errors import UnsafeOutputError
from snapledger.session import small_partition_settings
from snapledger.sources.files import Location

# Prefixes of the entries Spark leaves in an output directory after a complete or interrupted write.
_WRITER_PREFIXES = (
    "part-",
    "_SUCCESS",
    "_temporary",
    ".part-",
    "._SUCCESS",
    ".spark-staging",
)


def has_data(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything other than the hidden files Spark ignores."""
    return any(
        not name.startswith(("_", ".")) for name in Location(spark, path).names()
    )


def check_safe_to_overwrite(
    spark: SparkSession, path: str, partition_column: str | None = None
) -> None:
    """Raise if ``path`` contains anything other than Spark output with the same partitioning.

    Overwriting clears the directory, so a mistyped path could wipe a store or a home directory.
    """
    allowed_prefixes = (
        (*_WRITER_PREFIXES, f"{partition_column}=")
        if partition_column
        else _WRITER_PREFIXES
    )
    for name in Location(spark, path).names():
        if not name.startswith(allowed_prefixes):
            raise UnsafeOutputError(
                f"{path} holds {name}, which is no part of an earlier output"
            )


def check_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: object
) -> None:
    """Raise if the output path is inside an input path or contains one."""
    target = Location(spark, output_path)
    for source in (Location(spark, path) for path in input_paths):
        if source.holds(target) or target.holds(source):
            raise UnsafeOutputError(
                f"the output {output_path} overlaps the input {source}"
            )


def write_dataset(
    df: DataFrame, path: str, partition_column: str | None = None
) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and return the stored dataset.

    The data is read back with the original schema, so string partition values keep their leading
    zeros and empty output remains readable.
    """
    spark = df.sparkSession
    check_safe_to_overwrite(spark, path, partition_column)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.parquet(path, partitionBy=partition_column)
    return spark.read.schema(df.schema).parquet(path).to(df.schema.toNullable())


def write_partitioned(df: DataFrame, path: str, partition_column: str) -> DataFrame:
    """Like ``write_dataset``, but rebalance first to write few files per partition.

    Spark splits large partitions across tasks.
    """
    with small_partition_settings(df.sparkSession):
        return write_dataset(
            df.hint("rebalance", partition_column), path, partition_column
        )
