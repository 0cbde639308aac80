"""Shared model utilities: peer group features and logistic regression."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from math import ceil

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    exp,
    explode,
    get,
    lit,
    sequence,
    when,
)

from snapledger.operators.skew import measure_spread, salted_join

REGULARISATION = 0.001
MAX_ITERATIONS = 30
# Floating-point sums over partitions vary slightly between runs but are stable at this precision.
PROBABILITY_DIGITS = 6
# Spark scales features by a weighted variance, which matches that of the unaggregated rows only if
# no weight dominates the total. High-weight rows are therefore split, adding at most this many rows.
WEIGHT_SCALE = 100_000


def with_peer_totals(
    df: DataFrame,
    peers: DataFrame,
    time_col: str,
    group_cols: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``<group_col>_<measure>`` columns summing each measure over ``peers`` in the row's group.

    Peers must also match on ``time_col``. A null group has no peers. A window per group would put a
    large commune in a single task, so totals are aggregated first and added with a salted join.
    """
    enriched = df
    for group_col in group_cols:
        join_keys = [time_col, group_col]
        total_cols = [f"{group_col}_{measure}" for measure in measures]
        totals = peers.groupBy(*join_keys).sum(*measures).toDF(*join_keys, *total_cols)
        spread = measure_spread(df, join_keys)
        enriched = salted_join(enriched, totals, join_keys, "left", spread).fillna(
            0, total_cols
        )
    return enriched


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble numeric and boolean columns into a ``features`` array, replacing nulls with 0."""
    numeric_features = (
        coalesce(feature.cast("double"), lit(0.0)) for feature in features
    )
    return array(*numeric_features).alias("features")


def fit_probability_model(
    examples: DataFrame, label_col: str, copies: str | None = None, rounded: bool = True
) -> Column:
    """Fit a logistic regression on ``features`` and return its probability as a column expression.

    ``copies`` names a weight column holding the number of identical examples each row represents.
    If either class is missing, return the Laplace-smoothed positive rate instead.
    """
    weight = col(copies) if copies else lit(1)
    weight_sums = examples.agg(
        F.sum(weight), F.sum(when(col(label_col), weight))
    ).first()
    total, positive = (value or 0 for value in weight_sums)
    if positive in (0, total):
        return lit((positive + 1) / (total + 2))
    if copies:
        num_splits = F.ceil(weight / ceil(total / WEIGHT_SCALE))
        examples = examples.withColumn("_part", explode(sequence(lit(1), num_splits)))
        weight = weight / num_splits
    training_df = examples.select(
        array_to_vector("features").alias("features"),
        col(label_col).cast("double").alias("label"),
        weight.cast("double").alias("weight"),
    )
    regression = LogisticRegression(regParam=REGULARISATION, maxIter=MAX_ITERATIONS)
    model = regression.setWeightCol("weight").fit(training_df)
    terms = (
        get("features", i) * float(coef) for i, coef in enumerate(model.coefficients)
    )
    probability = 1 / (1 + exp(-sum(terms, model.intercept)))
    return F.round(probability, PROBABILITY_DIGITS) if rounded else probability
