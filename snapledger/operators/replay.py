"""Reconstruct table state from a change log.

Changes for each key are ordered by ``day``, then by ``change_id`` if present. The state as of a
date contains each key's latest change up to that date, unless it is a DELETE. Operations may occur
in any order, and duplicate rows do not affect the state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    signum,
    struct,
    trunc,
    when,
)

from snapledger.functions.rows import image, is_live, quoted
from snapledger.operators.dedup import first_per_group
from snapledger.operators.diff import transitions_to_changes
from snapledger.operators.prefilter import prefilter_by_keys
from snapledger.operators.skew import KeyDistribution, transform_by_key
from snapledger.schema import content_columns
from snapledger.session import FOLDERS_PER_TASK
from snapledger.sources.workspace import checkpoint_to_scratch


def change_order_columns(changes: DataFrame) -> list[str]:
    """Return the columns used to order changes within a key.

    Without ``change_id``, a valid log has one row per key and day. If there are more, operation
    and hash act as deterministic tie-breakers.
    """
    if "change_id" in changes.columns:
        return ["day", "change_id"]
    return [
        name for name in ("day", "operation", "hash_value") if name in changes.columns
    ]


def _newest_first(changes: DataFrame) -> list[Column]:
    return [desc(name) for name in change_order_columns(changes)]


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, including deletes."""
    return first_per_group(changes, keys, _newest_first(changes))


def final_state(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the table state after applying all changes."""
    live_rows = get_latest_changes(changes, keys).filter(is_live())
    return live_rows.select(*map(quoted, content_columns(changes)))


def state_as_of(changes: DataFrame, keys: Sequence[str], day: date) -> DataFrame:
    """Return the table state as of ``day``."""
    return final_state(changes.filter(col("day") <= day), keys)


def state_as_known_at(
    changes: DataFrame, keys: Sequence[str], day: date, known_before: datetime
) -> DataFrame:
    """Return the state as of ``day``, using only changes written before ``known_before``.

    ``revised`` flags rows that have since been superseded by a later write.
    """
    is_known = col("written_at") < lit(known_before.isoformat()).cast("timestamp_ntz")
    sort_key = struct("day", "change_id")
    row_image = image(["operation", "change_id", *content_columns(changes)])
    return (
        changes.filter(col("day") <= day)
        .groupBy(*keys)
        .agg(
            max_by(row_image, when(is_known, sort_key)).alias("then"),
            F.max(sort_key).alias("now"),
        )
        .filter(is_live("then.operation"))
        .select(
            "then.*", (col("then.change_id") != col("now.change_id")).alias("revised")
        )
        .drop("operation")
    )


def build_month_end_states(
    changes: DataFrame,
    keys: Sequence[str],
    known_on: Column,
    end_date: date,
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Build the state at each month end up to ``end_date`` in one pass, with the date in ``day``.

    A change takes effect on the later of its own day and ``known_on``. Pass ``spread`` to reuse a
    precomputed key distribution for the log.
    """
    months = explode(sequence("_month", "_until", expr("interval 1 month")))
    monthly = _build_month_intervals(
        changes, keys, known_on, end_date, spread
    ).withColumn("_month", months)
    return monthly.select(
        last_day("_month").alias("day"), *map(quoted, content_columns(changes))
    )


def build_month_end_dumps(
    changes: DataFrame,
    keys: Sequence[str],
    known_on: Column,
    days: Sequence[date],
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Build the month-end states for ``days``, partitioned for writing without a shuffle or sort.

    Each row is checkpointed once, however many months it is valid for, and each scan of the
    checkpoint produces one batch of months. Regardless of history length, a task therefore holds at
    most ``FOLDERS_PER_TASK`` days, in contiguous key ranges that compress well.
    """
    intervals = checkpoint_to_scratch(
        _build_month_intervals(changes, keys, known_on, max(days), spread, ranged=True)
    )

    def build_batch_dumps(batch_days: Sequence[date]) -> DataFrame:
        overlapping = intervals.filter(
            (col("_month") <= batch_days[-1]) & (col("_until") >= batch_days[0])
        )
        exploded = overlapping.select(explode(lit(list(batch_days))).alias("day"), "*")
        return exploded.filter(col("day").between(col("_month"), col("_until")))

    dumps = map(build_batch_dumps, batched(sorted(days), FOLDERS_PER_TASK))
    return reduce(DataFrame.union, dumps).drop("_month", "_until")


def _build_month_intervals(
    changes: DataFrame,
    keys: Sequence[str],
    known_on: Column,
    end_date: date,
    spread: KeyDistribution | None,
    ranged: bool = False,
) -> DataFrame:
    """Return row versions, each valid at every month end from ``_month`` to ``_until``."""
    sort_key = image(change_order_columns(changes))
    fields = map(quoted, content_columns(changes))
    key_window = Window.partitionBy(*keys).orderBy("_month")
    month = col("_month")

    def build_intervals(df: DataFrame) -> DataFrame:
        return (
            first_per_group(df, [*keys, "_month"], _newest_first(changes))
            .withColumn("_newest", F.max(sort_key).over(key_window))
            .filter(sort_key == col("_newest"))
            .withColumn(
                "_until", coalesce(lead(month).over(key_window) - 1, lit(end_date))
            )
        )

    with_month = changes.withColumn("_month", trunc(greatest("day", known_on), "month"))
    intervals = transform_by_key(
        with_month.filter(month <= end_date),
        keys,
        build_intervals,
        ranged=ranged,
        spread=spread,
    )
    return intervals.filter(is_live()).select("_month", "_until", *fields)


def count_by_operation(changes: DataFrame) -> DataFrame:
    """Count the stored rows per operation."""
    return changes.groupBy("operation").count()


def get_period_boundary_states(
    changes: DataFrame, keys: Sequence[str], fields: Sequence[str], period: Column
) -> DataFrame:
    """Return each key's ``fields`` ``before`` and ``after`` every ``period`` with a change to it.

    ``period`` must be non-decreasing in ``day``. Each period is reduced to its latest change before
    the shuffle, so a key's row count in any one task is bounded by the number of periods.
    """
    newest_first = _newest_first(changes)

    def add_before_image(df: DataFrame) -> DataFrame:
        latest_per_period = first_per_group(df, [*keys, "period"], newest_first)
        before = lag("after").over(Window.partitionBy(*keys).orderBy("period"))
        return latest_per_period.select(
            *keys, "period", before.alias("before"), "after"
        )

    after_images = changes.select(
        *keys,
        *change_order_columns(changes),
        period.alias("period"),
        when(is_live(), image(fields)).alias("after"),
    )
    return transform_by_key(after_images, keys, add_before_image)


def compute_state_transitions(
    changes: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str],
    period: Column | None = None,
) -> DataFrame:
    """Compute the transitions of ``fields`` per day, or per ``period`` if given.

    The period is returned as ``day``. Changes that cancel out within a period produce no row.
    """
    boundary_states = get_period_boundary_states(
        changes, keys, fields, col("day") if period is None else period
    )
    changed = boundary_states.filter(~col("before").eqNullSafe(col("after")))
    return changed.withColumnRenamed("period", "day")


def build_minimal_log(
    changes: DataFrame, keys: Sequence[str], period: Column | None = None
) -> DataFrame:
    """Build the smallest log that preserves the state at the end of each day or ``period``."""
    transitions = compute_state_transitions(
        changes, keys, content_columns(changes), period
    )
    return transitions_to_changes(transitions, leading=["day"])


def compute_net_changes(
    changes: DataFrame, keys: Sequence[str], old_day: date, new_day: date
) -> DataFrame:
    """Diff the states at two dates in one pass, without materializing either state."""
    if new_day < old_day:
        raise ValueError(f"{new_day} precedes {old_day}")
    period = when(col("day") <= old_day, old_day).otherwise(new_day)
    minimal_log = build_minimal_log(changes.filter(col("day") <= new_day), keys, period)
    return minimal_log.filter(col("day") > old_day).drop("day")


def build_revert_changes(
    changes: DataFrame, keys: Sequence[str], day_to_revert: date
) -> DataFrame:
    """Build the changes that revert one day. ``conflict`` flags keys that have later changes."""
    affected_changes = prefilter_by_keys(
        changes, keys, changes.filter(col("day") == day_to_revert)
    )
    relative_period = signum(datediff("day", lit(day_to_revert)))
    changed_later = (
        lead("period").over(Window.partitionBy(*keys).orderBy("period")).isNotNull()
    )
    inverse_transitions = (
        get_period_boundary_states(
            affected_changes,
            keys,
            content_columns(changes),
            relative_period.cast("int"),
        )
        .withColumn("conflict", changed_later)
        .filter((col("period") == 0) & ~col("before").eqNullSafe(col("after")))
        .select(col("after").alias("before"), col("before").alias("after"), "conflict")
    )
    return transitions_to_changes(inverse_transitions, trailing=["conflict"])


def versions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history with one row per key and date range of unchanged content.

    ``valid_from`` is inclusive; ``valid_to`` is exclusive, and is null for the current version.
    """
    key_window = Window.partitionBy(*keys).orderBy("day")
    return (
        compute_state_transitions(changes, keys, content_columns(changes))
        .withColumn("valid_to", lead("day").over(key_window))
        .filter(col("after").isNotNull())
        .select(
            row_number().over(key_window).alias("version"),
            col("day").alias("valid_from"),
            "valid_to",
            "after",
        )
        .select("version", "valid_from", "valid_to", "after.*")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply upserts and deletes to a target table that has one row per key.

    The target is only anti-joined with the changed keys. If those are small enough for Spark to
    broadcast, the target is not shuffled.
    """
    latest_changes = get_latest_changes(changes, keys)
    changed_keys = changes.select(image(keys).alias("_touched")).distinct()
    unchanged_rows = target.join(
        changed_keys, image(keys) == col("_touched"), "left_anti"
    )
    columns = [
        c
        for c in changes.columns
        if c in target.columns or c in content_columns(changes)
    ]
    upserts = latest_changes.filter(is_live()).select(*map(quoted, columns))
    return unchanged_rows.unionByName(upserts, allowMissingColumns=True)
