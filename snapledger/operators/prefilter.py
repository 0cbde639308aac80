"""Filter out rows with irrelevant keys before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

from snapledger.sources.workspace import checkpoint_to_scratch

MAX_BROADCAST_KEYS_CONF = "spark.snapledger.maxBroadcastKeys"
# Keys are broadcast as 8-byte hashes, so this is 32 MB regardless of key length.
DEFAULT_MAX_BROADCAST_KEYS = 4_000_000


def get_max_broadcast_keys(spark: SparkSession) -> int:
    """Return the row limit for broadcasting a table with a few fixed-width columns."""
    return int(spark.conf.get(MAX_BROADCAST_KEYS_CONF, str(DEFAULT_MAX_BROADCAST_KEYS)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is within the row limit.

    Triggers a count. ``df`` should be materialised and have only a few fixed-width columns.
    """
    return (
        broadcast(df) if df.count() <= get_max_broadcast_keys(df.sparkSession) else df
    )


@dataclass(frozen=True)
class KeyHashes:
    """A table of key hashes. ``few`` is true if it is small enough to broadcast."""

    table: DataFrame
    few: bool

    @classmethod
    def counted(cls, df: DataFrame) -> KeyHashes:
        """Count and wrap a materialised table whose only column is the ``xxhash64`` of distinct keys."""
        hashes = df.toDF("_wanted")
        table = broadcast_if_small(hashes)
        return cls(table, few=table is not hashes)

    def join(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        """Return the rows whose key hash is present (``left_semi``) or absent (``left_anti``)."""
        return df.join(self.table, xxhash64(*keys) == col("_wanted"), how)


def prefilter_by_keys(
    df: DataFrame, keys: Sequence[str], target_keys: DataFrame | KeyHashes
) -> DataFrame:
    """Keep all rows whose key is in ``target_keys``. Callers must tolerate false positives.

    The target keys are counted. If they fit in a broadcast, other keys are filtered out map-side.
    Otherwise all rows are returned, since the join would need the shuffle it is meant to avoid.
    Pass ``KeyHashes`` to filter several tables with a single count.
    """
    if not isinstance(target_keys, KeyHashes):
        hashes = target_keys.select(xxhash64(*keys).alias("_wanted")).distinct()
        target_keys = KeyHashes.counted(checkpoint_to_scratch(hashes))
    return target_keys.join(df, keys, "left_semi") if target_keys.few else df
