"""Predict whether a delete is permanent or a temporary gap in the source data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    date_add,
    lit,
    log1p,
    unix_date,
    when,
    xxhash64,
)

from snapledger.functions.address import address_identifier, street
from snapledger.models.learning import (
    feature_array,
    fit_probability_model,
    with_peer_totals,
)
from snapledger.operators.dedup import dedup_changes
from snapledger.operators.skew import transform_by_key, salted_join
from snapledger.schema import DELETE, INSERT, KEY, KEYS
from snapledger.sources.workspace import checkpoint_to_scratch


def predict_restoration_probabilities(
    changes: DataFrame, start_date: date, end_date: date, within_days: int = 30
) -> DataFrame:
    """Predict each DELETE's ``probability`` of its key being reinserted within ``within_days``.

    Deletes from ``start_date`` to ``end_date`` are scored. Features use only data available on the
    day of the delete: whether the same identifier or point was inserted under another key, change
    counts for the street and commune, and the key's previous deletes. The model is trained on
    deletes whose outcome window closed before ``start_date``. ``restored`` is the label.
    """
    inserts_and_deletes = changes.filter(
        col(KEY).isNotNull() & col("operation").isin(INSERT, DELETE)
    )
    events = checkpoint_to_scratch(_build_events(inserts_and_deletes, within_days))
    deletes = events.filter(col("deleted") == 1)
    deletes = with_peer_totals(
        deletes, events, "day", list(_grouping_columns()), ["inserted", "deleted"]
    )
    deletes = checkpoint_to_scratch(
        deletes.select("day", KEY, "restored", _build_features())
    )
    training_df = deletes.filter(date_add("day", within_days) < start_date)
    probability = fit_probability_model(training_df, "restored")

    deletes_to_score = inserts_and_deletes.filter(
        (col("operation") == DELETE) & col("day").between(start_date, end_date)
    )
    scores = deletes.select("day", KEY, "restored", probability.alias("probability"))
    return salted_join(
        dedup_changes(deletes_to_score, "day", KEY), scores, ["day", KEY]
    ).select("change_id", *scores.columns)


def _build_features() -> Column:
    return feature_array(
        [
            *(
                col(f"{group_col}_inserted") > 0
                for group_col in ("identifier", "point")
            ),
            *(log1p(f"{group_col}_inserted") for group_col in ("street", "commune")),
            *(log1p(f"{group_col}_deleted") for group_col in ("street", "commune")),
            log1p("earlier_deletes"),
        ]
    )


def _grouping_columns() -> dict[str, Column]:
    """Return the expressions used to group addresses that change on the same day."""
    return {
        "commune": col("commune_insee"),
        "street": street(),
        "identifier": address_identifier(),
        "point": concat("x", lit(" "), "y"),
    }


def _build_events(changes: DataFrame, within_days: int) -> DataFrame:
    """Aggregate inserts and deletes to one row per key and day, with hashed grouping columns."""
    event_cols = {
        "inserted": (col("operation") == INSERT).cast("int"),
        "deleted": (col("operation") == DELETE).cast("int"),
        **{
            name: when(column.isNotNull(), xxhash64(column))
            for name, column in _grouping_columns().items()
        },
    }
    key_window = Window.partitionBy(KEY).orderBy(unix_date("day"))
    is_restored = (
        F.max("inserted").over(key_window.rangeBetween(1, within_days)).eqNullSafe(1)
    )
    earlier_deletes = F.sum("deleted").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )

    def aggregate_daily(df: DataFrame) -> DataFrame:
        daily = df.groupBy(KEY, "day").agg(
            *(F.max(name).alias(name) for name in event_cols)
        )
        return daily.withColumns(
            {"restored": is_restored, "earlier_deletes": earlier_deletes}
        )

    return transform_by_key(
        changes.withColumns(event_cols).select(KEY, "day", *event_cols),
        KEYS,
        aggregate_daily,
    )
