"""Compare datasets that may have duplicate keys or different schemas."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.rows import quoted
from snapledger.operators.dedup import dedup_by_key
from snapledger.operators.diff import (
    transitions_to_changes,
    count_differences,
    is_changed,
    compute_transitions,
)
from snapledger.schema import (
    KEYS,
    escape_reserved_columns,
    content_columns,
    escape_keys,
)

logger = logging.getLogger(__name__)


def compare_folders(
    spark: SparkSession,
    paths: Sequence[str],
    keys: Sequence[str] = KEYS,
    ignored_cols: Sequence[str] = (),
) -> DataFrame:
    """Count insertions, deletions and updates between Parquet datasets, listed oldest first.

    Returns one row per pair of datasets. Rows are compared by a hash of all columns except
    ``ignored_cols``, reusing stored hashes where possible.
    """
    if len(paths) < 2:
        raise ValueError("a comparison needs at least two datasets")
    keys = escape_keys(keys)
    datasets = [
        escape_reserved_columns(read_dataset(spark, path, ignored_cols), keys)
        for path in paths
    ]
    return count_differences(datasets, keys)


def read_dataset(
    spark: SparkSession, path: str, ignored_cols: Sequence[str] = ()
) -> DataFrame:
    """Read a Parquet dataset, dropping ``ignored_cols`` and any stored hash that covers them."""
    df = spark.read.parquet(path)
    return df.drop(*ignored_cols, "hash_value") if ignored_cols else df


def differing_rows(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Return the changes from ``old`` to ``new``, comparing field values instead of hashes."""
    keys = escape_keys(keys)
    return transitions_to_changes(
        _compute_transitions(
            escape_reserved_columns(old, keys), escape_reserved_columns(new, keys), keys
        )
    )


def diff_rows_with_schema_drift(
    old: DataFrame, new: DataFrame, keys: Sequence[str] = KEYS
) -> DataFrame:
    """Like ``differing_rows``; ``layout_only`` flags updates due only to added/dropped columns."""
    keys = escape_keys(keys)
    old = escape_reserved_columns(old, keys)
    new = escape_reserved_columns(new, keys)
    old_columns = set(content_columns(old))
    new_columns = set(content_columns(new))
    logger.info(
        "Columns added: %s; lost: %s",
        sorted(new_columns - old_columns),
        sorted(old_columns - new_columns),
    )
    schema_drift_only = ~is_changed(sorted(old_columns & new_columns))
    transitions = _compute_transitions(old, new, keys).withColumn(
        "layout_only", schema_drift_only
    )
    return transitions_to_changes(transitions, trailing=["layout_only"])


def _compute_transitions(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    def dedup_and_project(df: DataFrame) -> DataFrame:
        return dedup_by_key(df, keys).select(*map(quoted, content_columns(df)))

    return compute_transitions(dedup_and_project(old), dedup_and_project(new), keys)
