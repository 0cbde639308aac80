"""Streaming integration of daily snapshot files."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from snapledger.days import parse_day
from snapledger.jobs.integration import prepare_snapshot, integrate_days
from snapledger.jobs.maintenance import backfill_day
from snapledger.operators.series import collect_distinct_days, filter_by_day
from snapledger.sources.files import Location, MetadataFile
from snapledger.sources.store import Store
from snapledger.streaming.runner import start

logger = logging.getLogger(__name__)


def start_integration(
    snapshots_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep the store up to date from a stream of daily snapshot files.

    New days in the same batch are integrated in one pass. Rows for an already integrated day are
    treated as another part of its file: they are ordered after the earlier parts, and the day's log
    is rewritten. Late days are backfilled. Days before the retained history are quarantined in the
    store's ``set-aside`` directory. To replace a bad file, use ``integrate_day`` or
    ``backfill_day``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        past_days = _integrate_past_days(store, batch_df, batch_id)
        integrate_days(store, batch_df.filter(~col("day").isin(past_days)))

    return start(
        snapshots_df.writeStream.foreachBatch(process_batch),
        store.root,
        trigger_interval,
    )


def _integrate_past_days(
    store: Store, batch_df: DataFrame, batch_id: int
) -> list[date]:
    """Backfill and return the batch's days that the log had reached before its first attempt.

    Their full snapshots are staged and recorded with the batch ID before the log is modified. A
    replayed batch therefore neither mistakes its own days for past days nor depends on a day it
    left partially written.
    """
    staging_dir = Location(store.spark, f"{store.root}/_stream")
    metadata = MetadataFile(staging_dir)
    if metadata.read().get("batch") != batch_id:
        logged_days = store.log.days()
        days = (
            collect_distinct_days(batch_df.filter(col("day") <= logged_days[-1]))
            if logged_days
            else []
        )
        for index, day in enumerate(days):
            day_df = filter_by_day(batch_df, day)
            snapshot_df = (
                _union_with_earlier_parts(store, day, day_df)
                if day in logged_days
                else day_df
            )
            snapshot_df.write.mode("overwrite").parquet(f"{staging_dir}/file-{index}")
        metadata.update(batch=batch_id, days=[day.isoformat() for day in days], done=0)

    days = list(map(parse_day, metadata.read()["days"]))
    for index in range(metadata.read()["done"], len(days)):
        day, day_df = days[index], store.spark.read.parquet(
            f"{staging_dir}/file-{index}"
        )
        if day < store.log.retained_from():
            logger.warning(
                "Set aside rows of %s, which precedes the retained history", day
            )
            day_df.write.mode("overwrite").parquet(
                f"{store.root}/set-aside/day={day}/batch={batch_id}"
            )
        else:
            backfill_day(store, day, day_df)
        metadata.update(done=index + 1)
    return days


def _union_with_earlier_parts(store: Store, day: date, df: DataFrame) -> DataFrame:
    existing_df, incoming_df = (
        part_df.drop("hash_value").withColumn("line_id", lit(index))
        for index, part_df in enumerate(
            [store.snapshot(day), prepare_snapshot(df, store.keys)]
        )
    )
    return existing_df.unionByName(incoming_df, allowMissingColumns=True)
