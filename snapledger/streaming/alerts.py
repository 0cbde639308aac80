"""Alert consumers when an address changes shortly after they looked it up.

Incoming lookups and changes are stored partitioned by period. Each micro-batch is joined with the
partitions it affects, and hot keys are recomputed for every batch.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from snapledger.operators.skew import two_sided_salted_join
from snapledger.schema import CHANGES_DDL, KEY, LOOKUPS_DDL
from snapledger.sources.files import Location
from snapledger.sources.workspace import Workspace, create_scratch_workspace
from snapledger.streaming.dedup import dedup_by_id
from snapledger.streaming.runner import read_landing_stream, start

ALERTS_DDL = (
    "lookup_id bigint, change_id bigint, cle_interop string, requested_at timestamp_ntz, "
    "operation string, day date, written_at timestamp_ntz"
)
LOOKUP_FIELDS = ("lookup_id", KEY, "requested_at")
CHANGE_FIELDS = ("change_id", KEY, "operation", "day", "written_at")

WINDOW = timedelta(days=7)
# With periods four windows long, 75% of lookup windows fall within a single partition.
PERIOD_DAYS = 4 * WINDOW.days


def start_alerts(
    spark: SparkSession,
    lookups_path: str,
    changes_path: str,
    output_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Join each lookup to the changes to its key written within ``WINDOW`` after the request.

    Both landing directories are read as streams. Each pair is written under ``output_dir`` exactly
    once, by the batch in which its second row arrives. A replayed batch overwrites its own output.
    """
    requested_at = col("requested_at")
    window_periods = array_distinct(
        array(_period_index(requested_at), _period_index(requested_at + WINDOW))
    )
    lookups_df = _dedup_keyed_rows(
        read_landing_stream(spark, lookups_path, LOOKUPS_DDL), LOOKUP_FIELDS
    )
    changes_df = _dedup_keyed_rows(
        read_landing_stream(spark, changes_path, CHANGES_DDL), CHANGE_FIELDS
    )
    events_df = lookups_df.withColumn("period", explode(window_periods)).unionByName(
        changes_df.withColumn("period", _period_index(col("written_at"))),
        allowMissingColumns=True,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with create_scratch_workspace(spark, "batch") as workspace:
            new_events_df = workspace.keep(batch_df.withColumn("batch", lit(batch_id)))
            stored_events_df = _store_batch_and_read_periods(
                new_events_df, f"{output_dir}/seen"
            )
            pairs_df = _join_new_pairs(
                stored_events_df, col("batch") == batch_id, workspace
            )
            pairs_df.write.mode("overwrite").parquet(
                f"{output_dir}/pairs/batch={batch_id}"
            )

    Location(spark, f"{output_dir}/pairs").make_folder()
    return start(
        events_df.writeStream.foreachBatch(process_batch), output_dir, trigger_interval
    )


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the lookup/change pairs written so far."""
    return spark.read.schema(ALERTS_DDL).parquet(f"{output_dir}/pairs").drop("batch")


def _join_new_pairs(
    events_df: DataFrame, is_new: Column, workspace: Workspace
) -> DataFrame:
    """Join lookups to changes, returning the pairs where at least one side matches ``is_new``.

    Keys that are skewed within a period, on either or both sides of the join, are salted.
    """
    lookups_df = events_df.filter("lookup_id IS NOT NULL").select(
        *LOOKUP_FIELDS, "period", is_new.alias("new")
    )
    # New changes join to both old and new lookups; old changes join only to new lookups.
    join_flag = explode(when(is_new, lit([False, True])).otherwise(lit([True]))).alias(
        "new"
    )
    changes_df = events_df.filter("change_id IS NOT NULL").select(
        *CHANGE_FIELDS, "period", join_flag
    )
    requested_at = col("requested_at")
    written_at = col("written_at")
    return (
        two_sided_salted_join(
            lookups_df, changes_df, [KEY, "period", "new"], workspace.keep
        )
        .filter((written_at > requested_at) & (written_at <= requested_at + WINDOW))
        .select(
            "lookup_id",
            "change_id",
            KEY,
            "requested_at",
            "operation",
            "day",
            "written_at",
        )
    )


def _dedup_keyed_rows(df: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Drop rows with a null key, select ``fields`` and deduplicate on the first field."""
    return dedup_by_id(df.filter(col(KEY).isNotNull()).select(*fields), fields[0])


def _period_index(timestamp: Column) -> Column:
    return floor(unix_date(timestamp.cast("date")) / PERIOD_DAYS)


def _store_batch_and_read_periods(batch_df: DataFrame, events_dir: str) -> DataFrame:
    """Write a batch partitioned by period and return all stored rows for only those periods."""
    writer = batch_df.hint("rebalance", "period").write.option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(events_dir, mode="overwrite", partitionBy=["period", "batch"])
    periods = batch_df.select("period").distinct().collect()
    reader = batch_df.sparkSession.read.schema(batch_df.schema).option(
        "basePath", events_dir
    )
    return reader.parquet(*(f"{events_dir}/period={period}" for (period,) in periods))
