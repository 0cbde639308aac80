"""Maintain the current-state table and its department report from a change stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.rows import is_live
from snapledger.jobs.report import roll_up_to_departments
from snapledger.operators.replay import get_latest_changes
from snapledger.schema import KEY, KEYS
from snapledger.sources.swap_table import DoubleBufferedTable
from snapledger.streaming.runner import start
from snapledger.streaming.upserts import UpsertTable


class LiveTable(UpsertTable):
    """The latest change per key. Tombstones prevent late changes from restoring deleted keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = KEYS,
        max_patches: int = 16,
    ) -> None:
        super().__init__(spark, path, keys, ["day", "change_id"], max_patches)

    def read(self) -> DataFrame:
        """Return the latest change for each key, excluding deleted keys."""
        return super().read().filter(is_live())


class LiveReport:
    """Address counts per commune, updated incrementally by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._addresses = LiveTable(spark, f"{path}/addresses")
        self._communes = DoubleBufferedTable(spark, f"{path}/communes")

    def read(self) -> DataFrame:
        """Return the address and commune counts for each non-empty department."""
        return roll_up_to_departments(self._communes.read())

    def update(self, changes_df: DataFrame, batch_id: int) -> None:
        """Update the counts by retracting the old state of the batch's keys and adding the new.

        Counts are published first and versioned by batch ID, so a replay does not double-count.
        """
        current_version = self._communes.find()
        if current_version is None or current_version.version != str(batch_id):
            old_df = self._addresses.stored_for(changes_df)
            new_df = get_latest_changes(old_df.unionByName(changes_df), KEYS)
            deltas_df = _to_address_deltas(old_df, -1).unionByName(
                _to_address_deltas(new_df, 1)
            )
            if batch_id > 0:
                deltas_df = deltas_df.unionByName(self._communes.read())
            totals_df = deltas_df.groupBy("commune_insee").agg(
                F.sum("addresses").alias("addresses")
            )
            self._communes.replace(
                totals_df.filter(col("addresses") != 0), str(batch_id)
            )
        self._addresses.upsert(changes_df)


def start_live_table(
    changes_df: DataFrame, table: LiveTable, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert a change stream into ``table``, handling late and duplicate changes."""
    writer = changes_df.writeStream.foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )
    return start(writer, table.path, trigger_interval)


def start_live_report(
    changes_df: DataFrame, report: LiveReport, trigger_interval: str | None = None
) -> StreamingQuery:
    """Refresh ``report`` from a change stream, handling late and duplicate changes."""
    projected_df = changes_df.select(
        KEY, "day", "change_id", "operation", "commune_insee"
    )
    return start(
        projected_df.writeStream.foreachBatch(report.update),
        report.path,
        trigger_interval,
    )


def _to_address_deltas(changes_df: DataFrame, weight: int) -> DataFrame:
    return changes_df.filter(is_live()).select(
        "commune_insee", lit(weight).alias("addresses")
    )
