"""The change log: plain Parquet in ``day=yyyy-MM-dd`` partitions, readable by any engine."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from snapledger.days import parse_day
from snapledger.errors import MissingDataError, IncompleteWriteError, UnsafeOutputError
from snapledger.session import small_partition_settings
from snapledger.sources.files import Location, MetadataFile
from snapledger.sources.workspace import Workspace


class ChangeLog:
    """A change log partitioned by day. Supports one writer at a time.

    A metadata file next to the partitions records the merged schema, which avoids reading Parquet
    footers; the days being written, which are excluded until committed; the earliest day of each
    write; the days that revert other days; and the first retained day. A log created by another
    tool has no metadata file until its next write.

    Disabling ``rebalance`` writes rows with their existing partitioning, which avoids a shuffle
    when they are already grouped by day.
    """

    def __init__(self, spark: SparkSession, path: str, rebalance: bool = True) -> None:
        self.spark = spark
        self.rebalance = rebalance
        self.folder = Location(spark, path)
        self._note = MetadataFile(self.folder)

    def partition(self, day: date) -> str:
        """Return the partition path for ``day``."""
        return f"{self.folder}/day={day.isoformat()}"

    def days(self) -> list[date]:
        """Return the committed, retained days, including those with no changes."""
        unfinished = set(self.unfinished_days())
        retention_start = self.retained_from()
        return [
            day
            for day in self._stored_days()
            if day >= retention_start and day not in unfinished
        ]

    def unfinished_days(self) -> list[date]:
        """Return the days of an in-progress or interrupted write."""
        return [parse_day(day) for day in self._note.read().get("unfinished", ())]

    def retained_from(self) -> date:
        """Return the earliest day whose snapshot can still be reconstructed."""
        return parse_day(self._note.read().get("retained_from", date.min))

    def is_foreign(self) -> bool:
        """Return whether the log was written entirely by another tool."""
        return "schema" not in self._note.read()

    def reverted_on(self, bad_day: date) -> date | None:
        """Return the day whose changes revert ``bad_day``, or None if no revert was started."""
        revert_day = self._note.read().get("reverts", {}).get(bad_day.isoformat())
        return parse_day(revert_day) if revert_day else None

    def expired_partitions(self) -> list[str]:
        """Return the partition paths before the first retained day, which are no longer read."""
        retention_start = self.retained_from()
        return [
            self.partition(day) for day in self._stored_days() if day < retention_start
        ]

    def revisions(self, days: Iterable[date]) -> dict[date, int]:
        """Return each day's revision, incremented by every write that may affect its snapshot."""
        start_days = [parse_day(day) for day in self._note.read().get("writes", ())]
        return {day: sum(start <= day for start in start_days) for day in days}

    def read(self, first: date = date.min, last: date = date.max) -> DataFrame:
        """Read changes from ``first`` to ``last`` inclusive, without listing other days' files."""
        self._require_finished(
            day for day in self.unfinished_days() if first <= day <= last
        )
        schema = self._schema()
        if not schema:
            raise MissingDataError(f"there is no change log at {self.folder}")
        reader = self.spark.read.schema(schema).option("basePath", self.folder.uri)
        paths = [self.partition(day) for day in self.days() if first <= day <= last]
        with small_partition_settings(self.spark):
            return reader.parquet(*paths)

    def require_new(self) -> None:
        """Raise if the log already contains history. Used by jobs that create a new log."""
        if self.days():
            raise UnsafeOutputError(f"there is a change log at {self.folder} already")

    def require_retained(self, day: date) -> None:
        """Raise if ``day`` precedes the retained history, as it would read as an empty table."""
        if day < (retention_start := self.retained_from()):
            raise MissingDataError(
                f"{day} precedes the retained history, which starts on {retention_start}"
            )

    def require_writable(self, days: Sequence[date]) -> None:
        """Raise if any day outside ``days`` is unfinished, as a new write would mask the gap."""
        self._require_finished(set(self.unfinished_days()) - set(days))

    def write(
        self,
        changes: DataFrame,
        days: Sequence[date],
        day_to_revert: date | None = None,
    ) -> None:
        """Overwrite the partitions for ``days`` with ``changes``, leaving all others untouched.

        Writing the same days again, as a retry or a correction, replaces them. ``day_to_revert``
        is the day that these changes revert, if any.
        """
        self.require_writable(days)
        existing_reverts = self._note.read().get("reverts", {})
        reverts = {
            bad_day: day
            for bad_day, day in existing_reverts.items()
            if parse_day(day) not in days
        }
        if day_to_revert:
            reverts[day_to_revert.isoformat()] = days[0].isoformat()
        self._begin(changes, days, writes=self._writes_including(days), reverts=reverts)
        self._finish(changes, days)

    def rewrite(self, changes: DataFrame, days: Sequence[date]) -> None:
        """Like ``write``, but for changes derived from the partitions being overwritten."""
        self._write_staged(changes, days, writes=self._writes_including(days))

    def start_at(self, day: date, initial_load: DataFrame) -> None:
        """Replace the history through ``day`` with ``initial_load``, that day's full snapshot."""
        self._write_staged(initial_load, [day], retained_from=day.isoformat())

    def resume(self) -> None:
        """Complete an interrupted ``rewrite`` or ``start_at``, if any."""
        if staged_path := self._note.read().get("staged"):
            self._finish(
                self.spark.read.parquet(f"{self.folder}/{staged_path}"),
                self.unfinished_days(),
            )

    def _write_staged(
        self, changes: DataFrame, days: Sequence[date], **metadata: object
    ) -> None:
        """Stage all changes before overwriting partitions, so an interruption cannot lose data."""
        self.require_writable(())
        staging = Workspace(self.folder, "_rewrite")
        changes.write.parquet(staging.path("changes"))
        self._begin(changes, days, staged=f"{staging.name}/changes", **metadata)
        self.resume()
        staging.remove()

    def _begin(
        self, changes: DataFrame, days: Sequence[date], **metadata: object
    ) -> None:
        schema = self._schema()
        for field in changes.schema:
            if field.name not in schema.names:
                schema.add(field.name, field.dataType)
        unfinished = [day.isoformat() for day in days]
        self._note.update(schema=schema.jsonValue(), unfinished=unfinished, **metadata)

    def _finish(self, changes: DataFrame, days: Sequence[date]) -> None:
        if len(days) == 1:
            self._write_partition(changes, days[0])
        else:
            self._write_partitions(changes, days)
        self._note.update(unfinished=[], staged=None)

    def _write_partition(self, changes: DataFrame, day: date) -> None:
        changes.drop("day").write.mode("overwrite").parquet(self.partition(day))

    def _write_partitions(self, changes: DataFrame, days: Sequence[date]) -> None:
        # Clear existing partitions: dynamic overwrite would leave stale rows in now-empty days.
        for day in set(days).intersection(self._stored_days()):
            self._write_partition(changes.filter(lit(False)), day)
        # Rebalancing produces one file for a typical day and splits an initial load across tasks.
        df = changes.hint("rebalance", "day") if self.rebalance else changes
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        with small_partition_settings(changes.sparkSession):
            writer.parquet(self.folder.uri, mode="overwrite", partitionBy="day")
        for day in set(days).difference(self._stored_days()):
            Location(self.spark, self.partition(day)).make_folder()

    def _writes_including(self, days: Sequence[date]) -> list[str]:
        previous_writes = self._note.read().get("writes", [])
        return [*previous_writes, min(days).isoformat()] if days else previous_writes

    def _stored_days(self) -> list[date]:
        names = self.folder.names()
        return [
            parse_day(name.removeprefix("day="))
            for name in names
            if name.startswith("day=")
        ]

    def _schema(self) -> StructType:
        if schema_json := self._note.read().get("schema"):
            return StructType.fromJson(schema_json)
        if self._stored_days():
            return self.spark.read.parquet(self.folder.uri, mergeSchema=True).schema
        return StructType()

    def _require_finished(self, unfinished: Iterable[date]) -> None:
        if days := sorted(unfinished):
            raise IncompleteWriteError(
                f"the run that wrote {days[0]} to {self.folder} did not finish; run it again"
            )
