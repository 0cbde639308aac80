"""Operators for a table of daily full snapshots, with ``day`` and a sort column such as ``line_id``.

All days are compared in one pass, instead of one join per pair of days. After deduplication a key
has one row per day, so every window partition is bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    get,
    lag,
    lead,
    lit,
    posexplode,
    sort_array,
    stack,
    when,
)

from snapledger.functions.rows import fingerprint, image
from snapledger.operators.dedup import dedup_by_key, first_per_group, occurrence_order
from snapledger.operators.diff import transitions_to_changes, is_update
from snapledger.operators.skew import transform_by_key
from snapledger.schema import content_columns


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct days in ascending order. The result size is bounded by the date range."""
    return sorted(row.day for row in df.select("day").distinct().collect())


def filter_by_day(snapshots: DataFrame, day: date) -> DataFrame:
    """Return the snapshot for ``day``."""
    return snapshots.filter(col("day") == day).drop("day")


def filter_latest_day(snapshots: DataFrame) -> DataFrame:
    """Return the snapshot for the latest day."""
    return snapshots.filter(col("day") == snapshots.agg(F.max("day")).scalar()).drop(
        "day"
    )


def get_latest_snapshot(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest snapshot, deduplicated to the first row per key."""
    return dedup_by_key(filter_latest_day(snapshots), keys)


def build_file_calendar(
    snapshots: DataFrame, known_days: Sequence[date] = ()
) -> DataFrame:
    """Return each snapshot day with the ``previous_day`` and ``next_day`` that have a snapshot.

    Passing ``known_days`` avoids scanning the input. The result has a broadcast hint: at one row
    per day, a century is only 36,525 rows.
    """
    if known_days:
        days = snapshots.sparkSession.createDataFrame(
            pa.table({"days": [list(known_days)]})
        )
    else:
        days = (
            snapshots.select("day")
            .distinct()
            .agg(sort_array(collect_list("day")).alias("days"))
        )
    indexed_days = days.select("days", posexplode("days").alias("place", "day"))
    return broadcast(
        indexed_days.select(
            "day",
            get("days", col("place") - 1).alias("previous_day"),
            get("days", col("place") + 1).alias("next_day"),
        )
    )


def link_adjacent_snapshots(
    snapshots: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    known_days: Sequence[date] = (),
) -> DataFrame:
    """Link the first row per key and day to the previous and next snapshots.

    ``after`` holds the row's ``fields``, and ``before`` their values in the previous snapshot, if
    the key was present. ``vanishes`` is true when a next snapshot exists and lacks the key.
    """
    calendar = build_file_calendar(snapshots, known_days)
    key_window = Window.partitionBy(*keys).orderBy("day")

    def link_rows(df: DataFrame) -> DataFrame:
        deduplicated = first_per_group(df, [*keys, "day"], ["_order"]).join(
            calendar, "day"
        )
        in_previous_snapshot = lag("day").over(key_window) == col("previous_day")
        return deduplicated.drop("_order").withColumns(
            {
                "before": when(in_previous_snapshot, lag("after").over(key_window)),
                "vanishes": ~lead("day").over(key_window).eqNullSafe(col("next_day")),
            }
        )

    after_images = snapshots.select(
        *keys,
        "day",
        occurrence_order(snapshots).alias("_order"),
        image(fields).alias("after"),
    )
    return transform_by_key(after_images, keys, link_rows)


def compute_daily_transitions(
    snapshots: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    first_load: bool = True,
    known_days: Sequence[date] = (),
) -> DataFrame:
    """Compute the transitions of ``fields`` between consecutive snapshots, with their ``day``.

    With ``first_load``, the earliest snapshot is compared with an empty table.
    """
    has_changed = ~col("after").eqNullSafe(col("before"))
    if not first_load:
        has_changed &= col("previous_day").isNotNull()
    changed_rows = link_adjacent_snapshots(snapshots, keys, fields, known_days).filter(
        has_changed | col("vanishes")
    )
    upsert_columns = (has_changed, "day", "before", "after")
    delete_columns = ("vanishes", "next_day", "after", lit(None))
    stacked = stack(lit(2), *upsert_columns, *delete_columns).alias(
        "happens", "day", "before", "after"
    )
    return changed_rows.select(*keys, stacked).filter("happens").drop("happens")


def compute_daily_updates(
    snapshots: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Compute transitions for keys present in two consecutive snapshots with different ``fields``."""
    linked = link_adjacent_snapshots(snapshots, keys, fields)
    return linked.filter(col("before") != col("after")).select(
        *keys, "day", "before", "after"
    )


def compute_daily_changes(
    snapshots: DataFrame,
    keys: Sequence[str],
    strict: bool = False,
    known_days: Sequence[date] = (),
) -> DataFrame:
    """Compute the change log that integrating each snapshot in turn would write, without hashes.

    Updates are detected by fingerprint or, with ``strict``, by comparing every field. Equal rows
    have equal fingerprints, so only the few rows that differ are hashed.
    """
    fields = content_columns(snapshots)
    transitions = compute_daily_transitions(
        snapshots, keys, fields, known_days=known_days
    )
    if not strict:
        fingerprint_changed = fingerprint(fields, "before") != fingerprint(
            fields, "after"
        )
        transitions = transitions.filter(~is_update() | fingerprint_changed)
    return transitions_to_changes(transitions, leading=["day"])
