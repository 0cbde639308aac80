"""Pair each change with the previous change for its key, even in heavily skewed logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, count, expr, lag, lead, lit, stack, when

from snapledger.functions.rows import image, is_live
from snapledger.operators.skew import transform_by_key, get_hot_key_threshold
from snapledger.schema import UPDATE

# Bucket width in change IDs, as a multiple of the hot-key threshold. The default width of a million
# keeps both a bucket and the boundary rows of a key with 10**12 changes at about a million rows.
RUN_FACTOR = 100


def key_history_window(keys: Sequence[str]) -> WindowSpec:
    """Return an ordered window over all changes for a key. Use only for keys known not to be hot."""
    return Window.partitionBy(*keys).orderBy("day", "change_id")


def with_previous(
    changes: DataFrame, keys: Sequence[str], value: Column, output_col: str
) -> DataFrame:
    """Add ``value`` from the key's previous change as ``output_col``. Changes must be distinct.

    Equivalent to ``lag``, but avoids a window over the whole key. Each key's changes are bucketed
    by day and change ID range, so most rows have their predecessor in the same bucket. A second
    window groups only the first and last row of each bucket to lag across bucket boundaries.
    """
    bucket_id = expr(
        f"change_id div {RUN_FACTOR * get_hot_key_threshold(changes.sparkSession)}"
    )
    bucket_window = Window.partitionBy(*keys, "day", bucket_id).orderBy("change_id")
    lagged = changes.withColumn("_value", value).withColumns(
        {
            output_col: lag("_value").over(bucket_window),
            "_opens": lag("change_id").over(bucket_window).isNull(),
            "_closes": lead("change_id").over(bucket_window).isNull(),
        }
    )
    interior_row_id = when(~col("_opens") & ~col("_closes"), col("change_id"))
    boundary_window = Window.partitionBy(*keys, interior_row_id).orderBy(
        "day", "change_id"
    )
    previous = when(col("_opens"), lag("_value").over(boundary_window)).otherwise(
        col(output_col)
    )
    return lagged.withColumn(output_col, previous).drop("_value", "_opens", "_closes")


def pair_consecutive_changes(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Deduplicate changes and pair each with its predecessor. ``repeated`` flags duplicated changes.

    The ``current`` and ``previous`` structs hold the ``day``, ``operation`` and ``fields`` of the
    change and its predecessor. ``previous`` is null for a key's first change.
    """
    key_window = key_history_window(keys)
    change_id = col("change_id")

    def pair_with_window(df: DataFrame) -> DataFrame:
        window_columns = {
            "repeated": lead("change_id").over(key_window).eqNullSafe(change_id),
            "previous": lag("current").over(key_window),
            "_is_copy": lag("change_id").over(key_window).eqNullSafe(change_id),
        }
        return df.withColumns(window_columns).filter(~col("_is_copy")).drop("_is_copy")

    def pair_with_buckets(df: DataFrame) -> DataFrame:
        deduplicated = df.groupBy(*df.columns).agg((count("*") > 1).alias("repeated"))
        return with_previous(deduplicated, keys, col("current"), "previous")

    current = image(["day", "operation", *fields]).alias("current")
    change_images = changes.select(*keys, "day", "change_id", "operation", current)
    return transform_by_key(
        change_images, keys, pair_with_window, hot_steps=pair_with_buckets
    )


def get_update_pairs(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return the pairs in which an UPDATE follows a non-delete change to the same key."""
    pairs = pair_consecutive_changes(changes, keys, fields)
    return pairs.filter((col("operation") == UPDATE) & is_live("previous.operation"))


def build_change_feed(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Build a CDC feed with up to two rows per change: its ``before`` and ``after`` images."""
    stacked_images = stack(lit(2), lit("before"), "previous", lit("after"), "current")
    return (
        pair_consecutive_changes(changes, keys, fields)
        .select("change_id", "day", "operation", stacked_images.alias("image", "row"))
        .filter(is_live("row.operation"))
        .withColumn("row", image(fields, "row"))
        .select("change_id", "image", "day", "operation", "row.*")
    )
