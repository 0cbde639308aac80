"""Deterministic deduplication by key, independent of partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, min_by, row_number

from snapledger.functions.rows import image
from snapledger.schema import ORDER_COLUMNS


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group is never shuffled in full.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    ranked = df.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) <= n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, group_cols, order_by, 1, "_place").drop("_place")


def occurrence_order(df: DataFrame) -> Column:
    """Return the deduplication sort key: file position if available, otherwise hash and values.

    A non-deterministic choice could differ from day to day and would be logged as an update.
    """
    for name in ORDER_COLUMNS:
        if name in df.columns:
            return col(name)
    return image(sorted(df.columns, key=lambda name: (name != "hash_value", name)))


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first occurrence of each key and drop the ordering columns."""
    return first_per_group(df, keys, [occurrence_order(df)]).drop(*ORDER_COLUMNS)


def dedup_with_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first occurrence of each key with all columns, adding its row count as ``copies``."""
    return (
        df.groupBy(*keys)
        .agg(
            min_by(image(df.columns), occurrence_order(df)).alias("first"),
            count("*").alias("copies"),
        )
        .select("first.*", "copies")
    )


def dedup_changes(changes: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``change_id`` and ``columns`` for each change, with duplicates removed.

    Rows with the same ``change_id`` are identical, so a hash aggregation over narrow rows suffices.
    """
    return changes.select("change_id", *columns).distinct()
