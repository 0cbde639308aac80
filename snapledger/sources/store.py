"""Storage for a table's change log and latest snapshot."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, convert_timezone, lit

from snapledger.functions.rows import derive_surrogate_id, with_fingerprint
from snapledger.operators.dedup import dedup_by_key
from snapledger.operators.replay import change_order_columns, final_state
from snapledger.schema import (
    KEYS,
    escape_reserved_columns,
    unescape_reserved_columns,
    escape_keys,
)
from snapledger.sources.changelog import ChangeLog
from snapledger.sources.datasets import (
    check_no_path_overlap,
    check_safe_to_overwrite,
    has_data,
    write_dataset,
)
from snapledger.sources.files import Location
from snapledger.sources.swap_table import TableVersion, DoubleBufferedTable

logger = logging.getLogger(__name__)


class Store:
    """A change log (``log``) and its latest snapshot (``latest``) under one root directory.

    The log is the source of truth for what has been integrated. A stored snapshot only avoids a log
    replay, so a missing or partially written one is rebuilt and never mistaken for a first run.

    With ``strict``, updates are detected by comparing fields instead of fingerprints. If
    ``latest_path`` is set, every run also exports the latest snapshot there for external readers.
    ``log_path`` adopts an existing day-partitioned log in place; a snapshot that its writer left in
    ``latest_path`` is then trusted, and the log is not replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        keys: Sequence[str] = KEYS,
        strict: bool = False,
        log_path: str | None = None,
        latest_path: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.keys = escape_keys(keys)
        self.strict = strict
        self.log = ChangeLog(spark, log_path or f"{root}/log")
        self.snapshots = DoubleBufferedTable(
            spark, f"{root}/latest", bucket_keys=self.keys
        )
        self.latest_path = latest_path
        if latest_path:
            check_no_path_overlap(
                spark, latest_path, self.log.folder, self.snapshots.folder
            )
            check_safe_to_overwrite(spark, latest_path)

    @property
    def compared(self) -> list[str] | None:
        """The columns compared to detect updates. None means all content columns."""
        return None if self.strict else ["hash_value"]

    def snapshot(self, day: date, bucketed: bool = False) -> DataFrame:
        """Return the table as of ``day``, with ``hash_value``. Set ``bucketed`` to join by key."""
        if table_version := self.snapshots.find(day.isoformat()):
            return self.snapshots.read(table_version, bucketed)
        if day == self._adoptable_day():
            return self._foreign_snapshot()
        logger.info(
            "No whole snapshot of %s is stored; rebuilding it from the log", day
        )
        return with_fingerprint(final_state(self.log.read(last=day), self.keys))

    def latest(self) -> DataFrame | None:
        """Return the snapshot for the last integrated day, or None before the first run."""
        days = self.log.days()
        return self.snapshot(days[-1]) if days else None

    def publish(self, table_version: TableVersion) -> None:
        """Publish a staged snapshot and export it to ``latest_path``, if set.

        The plain Parquet export is not atomic. It is complete only once ``_SUCCESS`` exists.
        """
        self.snapshots.publish(table_version)
        if self.latest_path:
            write_dataset(
                unescape_reserved_columns(self.snapshots.read(table_version)),
                self.latest_path,
            )

    def adopt(self) -> None:
        """Import an externally written snapshot into the store before a run overwrites it."""
        if (day := self._adoptable_day()) and not self.snapshots.find(day.isoformat()):
            logger.info("Adopting %s as the snapshot of %s", self.latest_path, day)
            self.snapshots.replace(self._foreign_snapshot(), day.isoformat())

    def _adoptable_day(self) -> date | None:
        if (
            self.latest_path
            and self.log.is_foreign()
            and has_data(self.spark, self.latest_path)
        ):
            is_partial_write = (
                Location(self.spark, self.latest_path) / "_temporary"
            ).exists()
            return None if is_partial_write else max(self.log.days(), default=None)
        return None

    def _foreign_snapshot(self) -> DataFrame:
        snapshot_df = escape_reserved_columns(
            self.spark.read.parquet(self.latest_path), self.keys
        )
        return with_fingerprint(dedup_by_key(snapshot_df, self.keys), if_missing=True)

    def history(self, end_day: date = date.max) -> DataFrame:
        """Return the log through ``end_day``, with ``change_id`` and ``written_at`` for analytics.

        Integration stores neither column, which keeps reruns idempotent. Where they are missing,
        the ID is derived from the change and the timestamp is its file's modification time in UTC.
        """
        changes_df = self.log.read(last=end_day)
        file_modified_at = col("_metadata.file_modification_time").cast("timestamp_ntz")
        derived_columns = {
            "change_id": derive_surrogate_id(
                [*self.keys, *change_order_columns(changes_df)]
            ),
            "written_at": convert_timezone(None, lit("UTC"), file_modified_at),
        }
        return changes_df.withColumns(
            {
                name: coalesce(name, value) if name in changes_df.columns else value
                for name, value in derived_columns.items()
            }
        )
