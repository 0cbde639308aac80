"""Change detection between two keyed tables.

Every comparison in the library produces *transitions*: one row per changed key with two struct
columns, ``before`` and ``after``, each null if the key is absent on that side.
``transitions_to_changes`` converts them to change log rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    get,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from snapledger.functions.rows import image, quoted, with_fingerprint
from snapledger.operators.dedup import dedup_by_key
from snapledger.schema import DELETE, INSERT, ORDER_COLUMNS, UPDATE, content_columns


def is_changed(compared: Sequence[str]) -> Column:
    """Return whether a transition inserts or deletes its key, or changes a ``compared`` field."""
    return (
        col("before").isNull()
        | col("after").isNull()
        | (image(compared, "before") != image(compared, "after"))
    )


def is_update() -> Column:
    """Return whether a transition's key exists on both sides."""
    return col("before").isNotNull() & col("after").isNotNull()


def transitions_to_changes(
    transitions: DataFrame, leading: Sequence[str] = (), trailing: Sequence[str] = ()
) -> DataFrame:
    """Flatten transitions to ``operation`` and the after image (the before image for a DELETE).

    ``leading`` and ``trailing`` name other columns to include at the start and end of each row.
    """
    operation = (
        when(col("before").isNull(), INSERT)
        .when(col("after").isNull(), DELETE)
        .otherwise(UPDATE)
    )
    labelled = transitions.withColumns(
        {"operation": operation, "_image": coalesce("after", "before")}
    )
    return labelled.select(*leading, "operation", "_image.*", *trailing)


def align_schemas(old: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align both tables to the union of their columns, filling missing columns with nulls."""
    column_types = {field.name: field.dataType for field in (*old.schema, *new.schema)}

    def add_missing_columns(df: DataFrame) -> DataFrame:
        existing_cols = set(df.columns)
        return df.select(
            *(
                (
                    quoted(name)
                    if name in existing_cols
                    else lit(None).cast(data_type).alias(name)
                )
                for name, data_type in column_types.items()
            )
        )

    return (
        (old, new)
        if old.columns == new.columns
        else (add_missing_columns(old), add_missing_columns(new))
    )


def compute_transitions(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the transitions between two tables with unique keys. Their schemas may differ.

    ``compared`` names the columns to compare and defaults to all content columns.

    The join uses plain equality because a null-safe join cannot reuse the partitioning from
    deduplication or bucketing and would reshuffle both tables. A null key therefore produces an
    unmatched row per side, and these are merged by an aggregation over only the changed rows.
    """
    old, new = align_schemas(old, new)
    has_changed = is_changed(compared or content_columns(new))
    row_image = image(new.columns)
    return (
        old.select(*keys, row_image.alias("before"))
        .join(new.select(*keys, row_image.alias("after")), list(keys), "full")
        .filter(has_changed)
        .groupBy(*keys)
        .agg(
            *(first(side, ignorenulls=True).alias(side) for side in ("before", "after"))
        )
        .filter(has_changed)
    )


def detect_changes(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Return the inserts, updates and deletes from ``old`` to ``new``, using a single join."""
    return transitions_to_changes(compute_transitions(old, new, keys, compared))


def count_differences(datasets: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Count the rows and changes for every pair of datasets, reading each dataset once.

    Returns one row per pair, identified by the list indices ``old`` and ``new``. Duplicate keys are
    allowed. An existing ``hash_value`` is used as is, and computed if missing. Each dataset is
    reduced to keys and hashes and shuffled once, for both deduplication and comparison.
    """
    indices = range(len(datasets))

    def get_deduped_hashes(index: int) -> DataFrame:
        df = with_fingerprint(datasets[index], if_missing=True)
        projected = df.select(
            *keys, *(name for name in ORDER_COLUMNS if name in df.columns), "hash_value"
        )
        entry = struct(
            lit(index).alias("place"), coalesce("hash_value", lit("")).alias("hash")
        )
        return dedup_by_key(projected, keys).select(*keys, entry.alias("_entry"))

    combined = reduce(DataFrame.union, map(get_deduped_hashes, indices))
    hash_by_index = map_from_entries(collect_list("_entry"))
    hashes_per_key = combined.groupBy(*keys).agg(
        array(*(hash_by_index[i] for i in indices)).alias("_hashes")
    )
    # Encode each key's history as a pattern of first-occurrence positions, e.g. [1, 1, null, 4].
    # Most keys share a few patterns.
    pattern = transform("_hashes", lambda value: array_position("_hashes", value))
    pattern_counts = hashes_per_key.groupBy(pattern.alias("story")).agg(
        count("*").alias("keys")
    )
    # A zero-count placeholder row keeps every pair in the result when all datasets are empty.
    placeholder = combined.sparkSession.sql(
        "SELECT CAST(NULL AS array<bigint>) AS story, 0L AS keys"
    )

    pairs_sql = ", ".join(
        f"struct({old} AS old, {new} AS new)" for old, new in combinations(indices, 2)
    )
    before = get("story", "old")
    after = get("story", "new")
    measures = {
        "old_rows": before.isNotNull(),
        "new_rows": after.isNotNull(),
        "insertions": before.isNull() & after.isNotNull(),
        "deletions": before.isNotNull() & after.isNull(),
        "updates": before != after,
    }
    return (
        pattern_counts.unionByName(placeholder)
        .select("story", "keys", inline(expr(f"array({pairs_sql})")))
        .groupBy("old", "new")
        .agg(
            *(
                F.sum(when(condition, col("keys")).otherwise(0)).alias(name)
                for name, condition in measures.items()
            )
        )
    )
