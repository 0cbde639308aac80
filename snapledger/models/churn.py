"""Predict which addresses will change within a forecast horizon."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log,
    log1p,
    lower,
    max_by,
    median,
    when,
    xxhash64,
)

from snapledger.functions.address import street
from snapledger.functions.rows import is_live
from snapledger.models.learning import (
    feature_array,
    fit_probability_model,
    with_peer_totals,
)
from snapledger.operators.skew import transform_by_key
from snapledger.schema import KEY, KEYS, UPDATE
from snapledger.sources.workspace import checkpoint_to_scratch

TRAINING_PERIODS = 2
# A day with at least this multiple of the median volume is a bulk load or an incident, not normal
# activity. It is excluded from the count features, but not from the label.
MASS_EVENT_FACTOR = 10
# Pseudocount that smooths a small group's activity rate towards the rate over all addresses.
SMOOTHING_ROWS = 10

_PEER_GROUPS = ("supplier", "commune", "street")


def predict_change_probabilities(
    changes: DataFrame,
    cutoff: date,
    horizon_end: date,
    training_periods: int = TRAINING_PERIODS,
) -> DataFrame:
    """Predict the ``probability`` that each address live at ``cutoff`` changes by ``horizon_end``.

    The model trains on ``training_periods`` consecutive horizon-length periods ending at the
    cutoff. The label is whether an address changed in a period, and the features describe how often
    it and its street, commune and supplier changed before. Rows after the cutoff are used only for
    ``changed``, the actual outcome for evaluation.
    """
    horizon = horizon_end - cutoff
    cutoffs = [cutoff - periods * horizon for periods in range(training_periods + 1)]
    keyed_changes = changes.filter(col(KEY).isNotNull())
    histories = checkpoint_to_scratch(
        _aggregate_key_histories(
            keyed_changes.filter(col("day") <= cutoff), cutoffs, horizon
        )
    )
    peer_groups = ["all", *_PEER_GROUPS]
    enriched_df = with_peer_totals(
        histories, histories, "cutoff", peer_groups, ["size", "active"]
    )
    features_df = checkpoint_to_scratch(
        enriched_df.select(KEY, "cutoff", "changes_next", _build_features())
    )
    probability = fit_probability_model(
        features_df.filter(col("cutoff") < cutoff), "changes_next"
    )

    future_changes = keyed_changes.filter(
        (col("day") > cutoff) & (col("day") <= horizon_end)
    )
    outcomes = future_changes.select(KEY, lit(True).alias("changed")).distinct()
    scoring_df = features_df.filter(col("cutoff") == cutoff).join(outcomes, KEY, "left")
    return scoring_df.select(
        KEY,
        col("changed").isNotNull().alias("changed"),
        probability.alias("probability"),
    )


def _build_features() -> Column:
    return feature_array(
        [
            log1p("updates_in_period"),
            log1p("updates_in_year"),
            log1p("updates_ever"),
            col("updates_in_year") >= 4,
            log1p("deletions_ever"),
            log1p(datediff("cutoff", "last_day")),
            log1p(datediff("cutoff", "first_day")),
            col("certified"),
            *(log(_smoothed_activity_rate(peer_group)) for peer_group in _PEER_GROUPS),
        ]
    )


def _smoothed_activity_rate(peer_group: str) -> Column:
    global_rate = (col("all_active") + 1) / (col("all_size") + 2)
    return (col(f"{peer_group}_active") + SMOOTHING_ROWS * global_rate) / (
        col(f"{peer_group}_size") + SMOOTHING_ROWS
    )


def _aggregate_key_histories(
    changes: DataFrame, cutoffs: Sequence[date], horizon: timedelta
) -> DataFrame:
    """Return one row per cutoff and live key, with its history aggregates and next-period label.

    Peer group keys are hashed, which keeps shuffled rows small and both aggregations hash-based.
    """
    daily_volumes = changes.groupBy("day").count()
    median_volume = daily_volumes.agg(median("count")).scalar()
    # Safe to broadcast: there is only one row per day.
    day_flags = daily_volumes.select(
        "day", (col("count") < MASS_EVENT_FACTOR * median_volume).alias("ordinary")
    )
    broadcast_day_flags = broadcast(day_flags)

    attribute_cols = {
        "live": is_live(),
        "updated": col("operation") == UPDATE,
        "certified": col("certification_commune").eqNullSafe("1"),
        "supplier": xxhash64(lower("source"), "certification_commune"),
        "commune": xxhash64("commune_insee"),
    }
    age_days = datediff("cutoff", "day")
    is_normal_day = col("ordinary")
    past_day = when(age_days >= 0, col("day"))
    is_normal_update = is_normal_day & col("updated")

    def aggregate_history(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(KEY, "day")
            .agg(*(max_by(name, "change_id").alias(name) for name in attribute_cols))
            .join(broadcast_day_flags, "day")
            .withColumn("cutoff", explode(lit(list(cutoffs))))
            .groupBy(KEY, "cutoff")
            .agg(
                *(max_by(name, past_day).alias(name) for name in attribute_cols),
                F.min("day").alias("first_day"),
                F.max(past_day).alias("last_day"),
                count_if(is_normal_update & age_days.between(0, horizon.days)).alias(
                    "updates_in_period"
                ),
                count_if(is_normal_update & age_days.between(0, 365)).alias(
                    "updates_in_year"
                ),
                count_if(is_normal_update & (age_days >= 0)).alias("updates_ever"),
                count_if(is_normal_day & ~col("live") & (age_days >= 0)).alias(
                    "deletions_ever"
                ),
                bool_or(age_days.between(-horizon.days, -1)).alias("changes_next"),
            )
        )

    projected_df = changes.withColumns(attribute_cols).select(
        KEY, "day", "change_id", *attribute_cols
    )
    return (
        transform_by_key(projected_df, KEYS, aggregate_history)
        .filter("live")
        .withColumns({"all": lit(True), "street": xxhash64(street())})
        .withColumns(
            {"size": lit(1), "active": (col("updates_in_year") > 0).cast("int")}
        )
    )
