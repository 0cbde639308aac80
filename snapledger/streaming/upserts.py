"""A merge-on-read table whose upsert cost scales roughly with batch size, not history size."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, to_json, when

from snapledger.functions.rows import image
from snapledger.operators.dedup import first_per_group
from snapledger.sources.files import Location, MetadataFile
from snapledger.sources.swap_table import DoubleBufferedTable

# Up to this many keys are looked up with an IN filter, which enables bucket pruning.
MAX_FILTER_KEYS = 2_000
# The base table is rewritten only once the patches reach this fraction of its size.
COMPACTION_RATIO = 0.25


class UpsertTable:
    """A table that keeps the latest row per key, defined by the highest ``order`` values.

    Each batch is written as a patch on top of a base table bucketed by key. Once there are
    ``max_patches``, they are compacted into a single patch, or into the base if large enough.
    The latest row takes precedence regardless of which layer holds it, so upserts are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        max_patches: int = 16,
    ) -> None:
        self.spark = spark
        self.path = path
        # Serialize the key to one string so it is never null and filters can prune buckets.
        self._key = to_json(image(keys)).alias("_key")
        self._order = order
        self._max_patches = max_patches
        self._base = DoubleBufferedTable(spark, f"{path}/base", bucket_keys=["_key"])
        self._note = MetadataFile(Location(spark, path))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._merged(*self._layers()).drop("_key")

    def stored_for(self, df: DataFrame) -> DataFrame:
        """Return the latest stored row for each key in ``df`` without shuffling the base table."""
        if self._slots() is None:
            return df.filter(lit(False))
        stored_df = DataFrame.unionByName(*self._layers())
        keys_df = df.select(self._key).distinct()
        filter_keys = [key for (key,) in keys_df.take(MAX_FILTER_KEYS + 1)]
        if len(filter_keys) <= MAX_FILTER_KEYS:
            return self._greatest(stored_df.filter(col("_key").isin(filter_keys))).drop(
                "_key"
            )
        return self._greatest(stored_df.join(keys_df, "_key", "left_semi")).drop("_key")

    def upsert(self, df: DataFrame) -> None:
        """Upsert a batch, which may contain late or duplicate rows."""
        df = df.select("*", self._key)
        slots = self._slots()
        if slots is None:
            self._replace_base(self._greatest(df))
        elif len(slots) < self._max_patches:
            self._add_patch(df, beside=slots)
        else:
            base_df, patches_df = self._layers()
            patch_bytes = sum(
                Location(self.spark, self._patch(slot)).size() for slot in slots
            )
            if patch_bytes < COMPACTION_RATIO * self._base.find().size:
                self._add_patch(patches_df.unionByName(df), beside=[])
            else:
                self._replace_base(self._merged(base_df, patches_df.unionByName(df)))

    def _add_patch(self, df: DataFrame, beside: list[int]) -> None:
        used_slots = self._slots()
        slot = next(slot for slot in count() if slot not in used_slots)
        self._greatest(df).write.mode("overwrite").parquet(self._patch(slot))
        self._note.update(slots=[*beside, slot])

    def _replace_base(self, df: DataFrame) -> None:
        self._base.replace(df, "base")
        self._note.update(slots=[])

    def _slots(self) -> list[int] | None:
        """Return the slot numbers of the active patches, or None before the first batch."""
        return self._note.read().get("slots")

    def _patch(self, slot: int) -> str:
        return f"{self.path}/patch-{slot}"

    def _layers(self) -> tuple[DataFrame, DataFrame]:
        base_df = self._base.read(bucketed=True)
        patch_paths = map(self._patch, self._slots() or ())
        return base_df, self.spark.read.schema(base_df.schema).parquet(*patch_paths)

    def _greatest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, ["_key"], [desc(name) for name in self._order])

    def _merged(self, base_df: DataFrame, patches_df: DataFrame) -> DataFrame:
        """Merge the patches into the base. Only the patches are shuffled, to match its buckets."""
        row_struct = image(base_df.columns)
        keep_old = image(self._order, "old") > image(self._order, "new")
        return (
            base_df.select("_key", row_struct.alias("old"))
            .join(
                self._greatest(patches_df).select("_key", row_struct.alias("new")),
                "_key",
                "full",
            )
            .select(when(keep_old, col("old")).otherwise(col("new")).alias("row"))
            .select("row.*")
        )
