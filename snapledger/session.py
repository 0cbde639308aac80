"""Recommended Spark settings. The library runs in any session but is tuned for these."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column doubles the time spent building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# With ``large_partition_settings``, this many open files have a lower combined buffer limit than a
# single file with Parquet's defaults.
FOLDERS_PER_TASK = 6


def session_builder(app_name: str = "snapledger") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


@contextmanager
def override_settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override SQL settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def small_partition_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune for thousands of small partitions, where per-file overhead dominates.

    By default, Spark lists each directory in a separate task and writes them all in a single task.
    """
    return override_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                spark.sparkContext.defaultParallelism
            ),
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        },
    )


def large_partition_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune for a few large partitions per task, where data volume dominates.

    By default, Spark sorts a task's rows by partition before writing, which spills to disk. These
    settings keep one writer open per partition instead, with one eighth of Parquet's default row
    group and dictionary page sizes.
    """
    return override_settings(
        spark,
        {
            "spark.sql.maxConcurrentOutputFileWriters": "32",
            "spark.sql.parquet.compression.codec": "zstd",
            "parquet.block.size": str(16 * 1024 * 1024),
            "parquet.dictionary.page.size": str(128 * 1024),
        },
    )
