"""Rebuild a point-in-time snapshot by replaying the change log."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from snapledger.days import parse_day
from snapledger.errors import OutOfOrderError
from snapledger.operators.replay import apply_changes, final_state, count_by_operation
from snapledger.schema import (
    KEYS,
    escape_reserved_columns,
    unescape_reserved_columns,
    escape_keys,
)
from snapledger.sources.changelog import ChangeLog
from snapledger.sources.datasets import check_no_path_overlap, write_dataset
from snapledger.sources.files import Location, MetadataFile

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dump:
    """A written dump, with counts of the replayed changes by operation."""

    day: date
    path: str
    rows: DataFrame
    replayed: dict[str, int]
    addresses: int

    def __str__(self) -> str:
        if not self.replayed and not self.addresses:
            return f"No change is logged on or before {self.day}; the dump {self.path} is empty"
        replayed = ", ".join(
            f"{count} {operation}" for operation, count in self.replayed.items()
        )
        return (
            f"Replayed {replayed or 'nothing'}; "
            f"{self.addresses} addresses on {self.day} written to {self.path}"
        )


class Checkpoints:
    """Full dumps stored under ``as_of=yyyy-MM-dd``, so a rebuild replays only later changes.

    Each checkpoint records the log revision for its day. Checkpoints made stale by a backfill or
    correction are skipped until ``ensure`` rewrites them.
    """

    def __init__(self, log: ChangeLog, path: str, keys: Sequence[str] = KEYS) -> None:
        check_no_path_overlap(log.spark, path, log.folder)
        self.log = log
        self.keys = escape_keys(keys)
        self.folder = Location(log.spark, path)
        self._note = MetadataFile(self.folder)

    def days(self) -> list[date]:
        """Return the days whose checkpoint is complete and matches the current log revision."""
        saved_revisions = {
            parse_day(day): revision for day, revision in self._written().items()
        }
        log_revisions = self.log.revisions(saved_revisions)
        return sorted(
            day for day in saved_revisions if saved_revisions[day] == log_revisions[day]
        )

    def read(self, days: Iterable[date]) -> DataFrame:
        """Read the checkpoints for ``days``, including the ``as_of`` partition column."""
        schema = StructType.fromJson(self._note.read()["schema"]).add(
            "as_of", DateType()
        )
        reader = self.log.spark.read.schema(schema).option("basePath", self.folder.uri)
        return reader.parquet(*map(self._path, days))

    def rebuild(self, day: date) -> tuple[DataFrame, DataFrame]:
        """Return the table as of ``day`` and the changes replayed since the last checkpoint."""
        base_day = max((as_of for as_of in self.days() if as_of <= day), default=None)
        if base_day is None or base_day < min(day, self.log.retained_from()):
            return _replay(self.log, day, self.keys)
        base = self.read([base_day]).drop("as_of")
        return _roll_forward(self.log, base, base_day, day, self.keys)

    def ensure(self, days: Iterable[date | str]) -> None:
        """Write missing or stale checkpoints, building each from the previous one."""
        pending_days = sorted(set(map(parse_day, days)).difference(self.days()))
        for day, revision in self.log.revisions(pending_days).items():
            snapshot, _ = self.rebuild(day)
            write_dataset(snapshot, self._path(day))
            saved_revisions = self._written() | {day.isoformat(): revision}
            self._note.update(
                written=saved_revisions, schema=snapshot.schema.jsonValue()
            )
            logger.info("Stored the checkpoint of %s", day)

    def _written(self) -> dict[str, int]:
        return self._note.read().get("written", {})

    def _path(self, day: date) -> str:
        return f"{self.folder}/as_of={day.isoformat()}"


def recompute(
    log: ChangeLog,
    day: date | str,
    output: str,
    keys: Sequence[str] = KEYS,
    checkpoints: Checkpoints | None = None,
    earlier: tuple[date | str, str] | None = None,
) -> Dump:
    """Write the table as of ``day`` to ``output``, overwriting any existing dump.

    Pass ``checkpoints``, or the ``(day, path)`` of an ``earlier`` dump, to replay only subsequent
    changes. The ``earlier`` dump is not validated against the log.
    """
    day, keys = parse_day(day), escape_keys(keys)
    check_no_path_overlap(log.spark, output, log.folder)
    if earlier:
        check_no_path_overlap(log.spark, output, earlier[1])
        base = escape_reserved_columns(log.spark.read.parquet(earlier[1]))
        snapshot, changes = _roll_forward(log, base, parse_day(earlier[0]), day, keys)
    elif checkpoints:
        check_no_path_overlap(log.spark, output, checkpoints.folder)
        snapshot, changes = checkpoints.rebuild(day)
    else:
        snapshot, changes = _replay(log, day, keys)
    observation = Observation()
    written_df = write_dataset(
        unescape_reserved_columns(snapshot).observe(
            observation, F.count("*").alias("rows")
        ),
        output,
    )
    replay_counts = dict(sorted(count_by_operation(changes).collect()))
    dump = Dump(day, output, written_df, replay_counts, observation.get["rows"])
    logger.info("%s", dump)
    return dump


def _replay(
    log: ChangeLog, day: date, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    log.require_retained(day)
    changes = log.read(last=day)
    return final_state(changes, keys), changes


def _roll_forward(
    log: ChangeLog, base: DataFrame, base_day: date, day: date, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    if base_day > day:
        raise OutOfOrderError(f"a dump of {base_day} cannot be brought back to {day}")
    if base_day < day:
        log.require_retained(base_day)
    changes = log.read(base_day + timedelta(days=1), day)
    return apply_changes(base, changes, keys), changes
