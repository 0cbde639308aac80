"""Helpers for reading landing directories and starting streaming queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from snapledger.session import override_settings

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state store's row count would add a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_landing_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing directory, regardless of file age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start(
    writer: DataStreamWriter, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a streaming query with its checkpoint under ``output_dir``.

    By default the query processes the available data and stops. With ``trigger_interval`` (e.g.
    ``"5 minutes"``) it keeps running.
    """
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    with override_settings(writer._spark, _ROCKSDB_STATE_SETTINGS):
        return triggered_writer.option(
            "checkpointLocation", f"{output_dir}/_checkpoint"
        ).start()
