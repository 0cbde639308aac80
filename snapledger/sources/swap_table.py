"""A double-buffered table that stays readable during a full overwrite."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.errors import MissingDataError
from snapledger.sources.bucketed import (
    default_bucket_count,
    read_bucketed,
    write_bucketed,
)
from snapledger.sources.files import Location, MetadataFile


@dataclass(frozen=True)
class TableVersion:
    """Metadata for one fully written version of a table."""

    version: str
    slot: str
    size: int
    schema: dict[str, Any]
    bucket_keys: list[str]
    buckets: int


class DoubleBufferedTable:
    """A table whose writes alternate between two Parquet directories, ``a`` and ``b``.

    A version is valid only while the metadata lists it and its files match the recorded size. The
    current version is never overwritten, so a crash leaves either the old or the new one intact. A
    third directory, ``c``, is used when an older version must also be retained.
    """

    def __init__(
        self, spark: SparkSession, path: str, bucket_keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.folder = Location(spark, path)
        self._bucket_keys = list(bucket_keys)
        self._note = MetadataFile(self.folder)

    def find(self, version: str | None = None) -> TableVersion | None:
        """Return a version (by default the last published), or None if missing or incomplete."""
        published = [
            TableVersion(**entry) for entry in self._note.read().get("copies", ())
        ]
        matches = [
            candidate for candidate in published if version in (None, candidate.version)
        ]
        if matches and (self.folder / matches[-1].slot).size() == matches[-1].size:
            return matches[-1]
        return None

    def path(self, table_version: TableVersion) -> str:
        """Return a version's directory, which any Parquet reader can open."""
        return f"{self.folder}/{table_version.slot}"

    def read(
        self, table_version: TableVersion | None = None, bucketed: bool = False
    ) -> DataFrame:
        """Read a table version, by default the last one published.

        Set ``bucketed`` when joining on the bucket keys. Bucketed reads require the catalog.
        """
        table_version = table_version or self.find()
        if table_version is None:
            raise MissingDataError(f"there is no whole table at {self.folder}")
        schema = StructType.fromJson(table_version.schema)
        if bucketed and table_version.bucket_keys:
            return read_bucketed(
                self.spark,
                self.path(table_version),
                schema,
                table_version.bucket_keys,
                table_version.buckets,
            )
        return self.spark.read.schema(schema).parquet(self.path(table_version))

    def stage(
        self, df: DataFrame, version: str, keep: TableVersion | None = None
    ) -> TableVersion:
        """Write a new version without publishing it, retaining the current one and ``keep``."""
        retained = {
            existing.slot: asdict(existing)
            for existing in (keep, self.find())
            if existing
        }
        self._note.update(copies=list(retained.values()))
        slot = next(slot for slot in "abc" if slot not in retained)
        target = self.folder / slot
        num_buckets = default_bucket_count(self.spark)
        self._write(df, target, num_buckets)
        schema = df.schema.jsonValue()
        return TableVersion(
            version, slot, target.size(), schema, self._bucket_keys, num_buckets
        )

    def publish(self, table_version: TableVersion) -> None:
        """Commit a staged version as the current one."""
        self._note.update(copies=[*self._note.read()["copies"], asdict(table_version)])

    def withdraw(self, *versions: str) -> None:
        """Invalidate stale versions by removing them from the metadata."""
        published = self._note.read().get("copies", [])
        if (
            valid := [entry for entry in published if entry["version"] not in versions]
        ) != published:
            self._note.update(copies=valid)

    def replace(self, df: DataFrame, version: str) -> None:
        """Stage and publish ``df``, which may be derived from the current version."""
        self.publish(self.stage(df, version))

    def _write(self, df: DataFrame, target: Location, num_buckets: int) -> None:
        if self._bucket_keys:
            write_bucketed(df, target.uri, self._bucket_keys, num_buckets)
        else:
            df.write.mode("overwrite").parquet(target.uri)
