"""An as-of join between dated requests and a change log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, collect_set, explode, lag, last, max_by, when

from snapledger.functions.rows import image
from snapledger.operators.replay import change_order_columns
from snapledger.operators.skew import transform_by_key, salt


def join_as_of(
    requests: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    as_of_col: str,
    fields: Sequence[str],
    distinct: bool = False,
) -> DataFrame:
    """Join each request to the latest change for its key on or before its date.

    The change's ``fields`` are added as a ``match`` struct, which is null if there is no such
    change or the key or date is null. ``distinct`` deduplicates requests without an extra shuffle.

    Requests are never joined to a key's full history. Both inputs are unioned and sorted per key,
    then the latest change is forward-filled, so the work is linear in the size of the inputs.
    """
    change_events = changes.dropna(subset=list(keys)).select(
        *keys,
        "day",
        image(change_order_columns(changes)).alias("order"),
        image(fields).alias("match"),
    )
    request_events = requests.select(
        *keys, col(as_of_col).alias("day"), image(requests.columns).alias("request")
    )
    events = change_events.unionByName(request_events, allowMissingColumns=True)
    resolve, resolve_hot_keys = (
        partial(func, keys=keys, distinct=distinct)
        for func in (_resolve_matches, _resolve_matches_by_day)
    )
    return transform_by_key(events, keys, resolve, hot_steps=resolve_hot_keys).select(
        "request.*", "match"
    )


def _forward_fill_match(window: WindowSpec) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last("match", ignorenulls=True).over(running_window).alias("match")


def _resolve_matches(
    events: DataFrame, keys: Sequence[str], distinct: bool
) -> DataFrame:
    # Nulls sort first, so undated requests precede all changes and each day's changes precede its
    # requests.
    window = Window.partitionBy(*keys).orderBy("day", "request", "order")
    should_keep = col("request").isNotNull()
    if distinct:
        should_keep &= ~lag("request").over(window).eqNullSafe(col("request"))
    resolved = events.select(
        "request", _forward_fill_match(window), should_keep.alias("wanted")
    )
    return resolved.filter("wanted").drop("wanted")


def _resolve_matches_by_day(
    events: DataFrame, keys: Sequence[str], distinct: bool
) -> DataFrame:
    """Resolve one match per key and day, replicating it only to the salts that have requests."""
    salted = events.withColumn(
        "salt", when(col("request").isNotNull(), salt("request"))
    )
    daily_matches = (
        salted.groupBy(*keys, "day")
        .agg(
            max_by("match", "order").alias("match"), collect_set("salt").alias("salts")
        )
        .select(
            *keys,
            "day",
            "salts",
            _forward_fill_match(Window.partitionBy(*keys).orderBy("day")),
        )
        .select(*keys, "day", explode("salts").alias("salt"), "match")
    )
    requests = salted.filter(col("request").isNotNull()).select(
        *keys, "day", "salt", "request"
    )
    if distinct:
        requests = requests.distinct()
    return requests.join(daily_matches, [*keys, "day", "salt"], "left").select(
        "request", "match"
    )
