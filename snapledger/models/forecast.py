"""Forecast daily change volumes."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    explode,
    lit,
    median,
    try_divide,
    weekday,
    when,
)

from snapledger.operators.dedup import dedup_changes
from snapledger.operators.totals import first_day
from snapledger.schema import OPERATIONS

PATTERN_WEEKS = 52
LEVEL_WEEKS = 12


def forecast_volumes(changes: DataFrame, cutoff: date, horizon_end: date) -> DataFrame:
    """Return ``forecast`` and ``actual`` change counts per operation and day after ``cutoff``.

    The forecast is the day-of-week median over the last year, scaled by the ratio of recent volumes
    to those medians. Medians are used because a single bulk edit can exceed weeks of normal volume.
    The model runs on daily counts, so its windows hold a year of rows regardless of log size.
    """
    start = cutoff - timedelta(weeks=PATTERN_WEEKS, days=-1)
    daily_counts = (
        changes.filter(col("day").between(start, horizon_end))
        .transform(dedup_changes, "day", "operation")
        .groupBy("day", "operation")
        .agg(count("*").alias("actual"))
    )
    calendar = changes.sparkSession.range((horizon_end - start).days + 1).select(
        date_add(lit(start), col("id").cast("int")).alias("day"),
        explode(lit(list(OPERATIONS))).alias("operation"),
    )
    # Exclude the initial load and earlier days, which do not reflect normal volume.
    is_observed = (col("day") > first_day(changes)) & (col("day") <= cutoff)
    is_recent = col("day") > cutoff - timedelta(weeks=LEVEL_WEEKS)
    weekday_median = median("seen").over(
        Window.partitionBy("operation", weekday("day"))
    )
    ratio = when(is_recent, try_divide("seen", "typical"))
    level = median(ratio).over(Window.partitionBy("operation"))
    return (
        calendar.join(daily_counts, ["day", "operation"], "left")
        .fillna(0)
        .withColumn("seen", when(is_observed, col("actual")))
        .withColumn("typical", coalesce(weekday_median, lit(0.0)))
        .withColumn("forecast", col("typical") * coalesce(level, lit(1.0)))
        .filter(col("day") > cutoff)
        .select("day", "operation", "actual", "forecast")
    )
