"""Analyse the change history of individual addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    struct,
    when,
)

from snapledger.functions.rows import is_live, operation_counts
from snapledger.operators.asof import join_as_of
from snapledger.operators.diff import is_update
from snapledger.operators.replay import compute_state_transitions
from snapledger.operators.sequence import (
    pair_consecutive_changes,
    key_history_window,
    with_previous,
)
from snapledger.operators.skew import transform_by_key
from snapledger.operators.totals import last_day
from snapledger.schema import ADDRESS_FIELDS, KEY, KEYS

LOOKUP_FIELDS = ("commune_insee", "voie_nom", "numero", "suffixe", "long", "lat")


def lookup_addresses_as_of(lookups: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the address as of the requested date for each distinct lookup."""
    requests = lookups.select("lookup_id", KEY, "as_of")
    fields = ["change_id", "day", "operation", *LOOKUP_FIELDS]
    match_is_live = is_live("match.operation")
    status = (
        when(col(KEY).isNull() | col("as_of").isNull(), "invalid")
        .when(col("match").isNull(), "unknown")
        .when(match_is_live, "live")
        .otherwise("deleted")
    )
    return join_as_of(requests, changes, KEYS, "as_of", fields, distinct=True).select(
        *requests.columns,
        status.alias("status"),
        "match.change_id",
        col("match.day").alias("changed_on"),
        *(
            when(match_is_live, col("match")[name]).alias(name)
            for name in LOOKUP_FIELDS
        ),
    )


def lifecycles(changes: DataFrame) -> DataFrame:
    """Return each key's first and last change, operation counts and days live to the log's end."""
    was_live = is_live("previous.operation").eqNullSafe(True)
    closed_interval_days = when(was_live, datediff("day", "previous.day")).otherwise(0)
    key_stats = (
        pair_consecutive_changes(changes, KEYS, [])
        .groupBy(KEY)
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *operation_counts(),
            # Every change except the last also appears as ``previous``, so the counts differ
            # only if the last change is live.
            (count_if(is_live()) > count_if(was_live)).alias("live"),
            F.sum(closed_interval_days).alias("days_live"),
        )
    )
    open_interval_days = when(col("live"), datediff(last_day(changes), "last_day") + 1)
    return key_stats.withColumn(
        "days_live", col("days_live") + open_interval_days.otherwise(0)
    )


def absences(changes: DataFrame) -> DataFrame:
    """Find each gap between an address's deletion and restoration, flagging unchanged content."""
    before_state = struct("day", col("before").alias("fields"))
    return (
        compute_state_transitions(changes, KEYS, ADDRESS_FIELDS)
        .filter(~is_update())
        .withColumn(
            "gone", lag(before_state).over(Window.partitionBy(KEY).orderBy("day"))
        )
        .filter(col("gone.fields").isNotNull())
        .select(
            KEY,
            col("gone.day").alias("deleted_on"),
            col("day").alias("restored_on"),
            datediff("day", "gone.day").alias("gap_days"),
            (col("after") == col("gone.fields")).alias("unchanged"),
        )
    )


def flapping(changes: DataFrame, min_reversals: int = 3) -> DataFrame:
    """Find addresses that bloat the log by repeatedly reverting to their previous content."""
    content_hash = col("hash_value")
    window = key_history_window(KEYS)
    is_changed = ~content_hash.eqNullSafe(col("replaced"))

    def find_transitions(df: DataFrame) -> DataFrame:
        transitions = df.withColumn("replaced", lag(content_hash).over(window)).filter(
            is_changed
        )
        return transitions.withColumn("replaced_earlier", lag("replaced").over(window))

    def find_hot_key_transitions(df: DataFrame) -> DataFrame:
        transitions = with_previous(
            df.distinct(), KEYS, content_hash, "replaced"
        ).filter(is_changed)
        return with_previous(transitions, KEYS, col("replaced"), "replaced_earlier")

    live_hashes = changes.filter(is_live()).select(
        KEY, "day", "change_id", content_hash
    )
    reversal_day = when(content_hash == col("replaced_earlier"), col("day"))
    return (
        transform_by_key(
            live_hashes, KEYS, find_transitions, hot_steps=find_hot_key_transitions
        )
        .groupBy(KEY)
        .agg(
            count(reversal_day).alias("reversals"),
            count_distinct(content_hash).alias("contents"),
            F.min(reversal_day).alias("first_reversal"),
            F.max(reversal_day).alias("last_reversal"),
        )
        .filter(col("reversals") >= min_reversals)
    )
