"""Compute totals over the table state at every date, without materializing those states.

Each transition subtracts its before image from the totals and adds its after image. These deltas
are first summed per day and group, so the running sum only processes aggregates.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lead,
    lit,
    sequence,
    stack,
)


def first_day(df: DataFrame) -> Column:
    """Return the earliest ``day`` in ``df`` as a scalar subquery."""
    return df.agg(F.min("day")).scalar()


def last_day(df: DataFrame) -> Column:
    """Return the latest ``day`` in ``df`` as a scalar subquery."""
    return df.agg(F.max("day")).scalar()


def to_signed_images(transitions: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot transitions into flattened before images (``sign`` -1) and after images (``sign`` 1)."""
    stacked_images = stack(lit(2), lit(-1), "before", lit(1), "after").alias(
        "sign", "image"
    )
    non_null_images = transitions.select(*passthrough_columns, stacked_images).filter(
        col("image").isNotNull()
    )
    return non_null_images.select(*passthrough_columns, "sign", "image.*")


def compute_running_totals(
    transitions: DataFrame,
    group_columns: Sequence[str],
    measures: Mapping[str, Column],
    end_date: Column,
    step: str = "1 day",
) -> DataFrame:
    """Compute the state's row count (``rows``) and the sum of each measure per ``day`` and group.

    A group has one row for every ``step`` up to ``end_date`` at which it is non-empty. Group
    columns and measures are read from the image fields. The running sum processes one row per group
    and day, so its window is bounded by the number of days even if there is only one group.
    """
    all_measures = {"rows": lit(1), **measures}
    deltas = (
        to_signed_images(transitions, "day")
        .groupBy("day", *group_columns)
        .agg(
            *(
                F.sum(col("sign") * measure).alias(name)
                for name, measure in all_measures.items()
            )
        )
    )
    group_window = Window.partitionBy(*group_columns).orderBy("day")
    interval = expr(f"interval {step}")
    running_totals = deltas.select(
        "day",
        *group_columns,
        lead("day").over(group_window).alias("next_day"),
        *(F.sum(name).over(group_window).alias(name) for name in all_measures),
    ).withColumn("until", coalesce((col("next_day") - interval).cast("date"), end_date))
    return running_totals.filter(col("rows") > 0).select(
        explode(sequence("day", "until", interval)).alias("day"),
        *group_columns,
        *all_measures,
    )
