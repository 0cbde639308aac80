"""Parquet datasets bucketed by key for shuffle-free joins.

Spark only reads bucketing metadata from a catalog, so each call temporarily registers the directory
as an external table. Dropping the table leaves its files intact, and no catalog state has to
persist between runs. Other readers see plain Parquet.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.functions.rows import quoted
from snapledger.session import override_settings


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"snapledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def default_bucket_count(spark: SparkSession) -> int:
    """Return the largest allowed bucket count that divides the shuffle partition count.

    Buckets and shuffle partitions use the same hash. When the counts match, freshly deduplicated
    rows are written as one file per bucket without another shuffle.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    return next(
        count
        for count in range(min(num_partitions, max_buckets), 0, -1)
        if num_partitions % count == 0
    )


def sorted_bucket_join_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins reuse the sort order of single-file buckets to avoid a sort."""
    return override_settings(
        spark, {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}
    )


def write_bucketed(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Overwrite ``path`` with ``df``, bucketed and sorted by ``keys``."""
    with _temporary_table(df.sparkSession) as table_name:
        writer = df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
        writer.saveAsTable(table_name, format="parquet", mode="overwrite", path=path)


def read_bucketed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    num_buckets: int,
) -> DataFrame:
    """Read a dataset written by ``write_bucketed`` with the same keys and bucket count."""
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    key_columns = ", ".join(map(quoted, keys))
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet "
            f"CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {num_buckets} BUCKETS "
            f"LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)
