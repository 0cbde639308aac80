"""Time-series analyses of the address dataset and its change log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    date_sub,
    datediff,
    desc,
    explode,
    grouping,
    lag,
    lead,
    lit,
    octet_length,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
    year,
)

from snapledger.functions.address import departement
from snapledger.functions.rows import is_live, operation_counts
from snapledger.operators.dedup import dedup_changes, top_n_per_group
from snapledger.operators.replay import compute_state_transitions
from snapledger.operators.sequence import pair_consecutive_changes
from snapledger.operators.skew import transform_by_key
from snapledger.operators.totals import first_day, last_day, compute_running_totals
from snapledger.schema import ADDRESS_FIELDS, INSERT, KEY, KEYS


def _month(day: Column | str = "day") -> Column:
    return trunc(day, "month").alias("month")


def daily_counts(changes: DataFrame) -> DataFrame:
    """Count live and certified addresses per department for every calendar day the log spans."""
    certified = col("certification_commune").eqNullSafe("1").cast("int")
    enriched = changes.withColumns(
        {"departement": departement(), "certified": certified}
    )
    transitions = compute_state_transitions(
        enriched, KEYS, ["departement", "certified"]
    )
    totals = compute_running_totals(
        transitions, ["departement"], {"certified": col("certified")}, last_day(changes)
    )
    return totals.withColumnRenamed("rows", "addresses")


def monthly_report(changes: DataFrame) -> DataFrame:
    """Return month-end totals per department, with rank and month-over-month growth."""
    transitions = compute_state_transitions(changes, KEYS, ["commune_insee"], _month())
    commune_totals = compute_running_totals(
        transitions, ["commune_insee"], {}, _month(last_day(changes)), step="1 month"
    )
    rank_window = Window.partitionBy("day").orderBy(desc("addresses"), "departement")
    department_window = Window.partitionBy("departement").orderBy("day")
    is_consecutive = lag("day").over(department_window) == add_months("day", -1)
    previous_count = when(
        is_consecutive, lag("addresses").over(department_window)
    ).otherwise(0)
    return (
        commune_totals.groupBy("day", departement())
        .agg(F.sum("rows").alias("addresses"), count("commune_insee").alias("communes"))
        .select(
            F.last_day("day").alias("month_end"),
            "departement",
            "addresses",
            "communes",
            row_number().over(rank_window).alias("place"),
            (col("addresses") - previous_count).alias("growth"),
        )
    )


def monthly_rollup(changes: DataFrame) -> DataFrame:
    """Count changes and distinct addresses per month by commune, by department and overall.

    An address that changed in several communes is flagged in the first one, both per department
    and overall. Distinct counts then become additive, so only commune totals need rolling up.
    """
    group_cols = ["month", "departement", "commune_insee"]
    count_cols = ("insertions", "updates", "deletions")
    key_month_window = Window.partitionBy(KEY, "month").orderBy(
        "departement", "commune_insee"
    )
    previous_department = lag(struct("departement")).over(key_month_window)
    flags = {
        "first_in_all": previous_department.isNull(),
        "first_in_department": ~previous_department.eqNullSafe(struct("departement")),
    }

    def aggregate_by_address(df: DataFrame) -> DataFrame:
        return (
            df.distinct()
            .groupBy(KEY, *group_cols)
            .agg(*operation_counts())
            .withColumns(flags)
        )

    def by_level(
        overall: Column | str, department: Column | str, commune: Column | str
    ) -> Column:
        return (
            when(grouping("departement") == 1, overall)
            .when(grouping("commune_insee") == 1, department)
            .otherwise(commune)
        )

    projected = changes.select(
        KEY, "change_id", _month(), departement(), "commune_insee", "operation"
    )
    return (
        transform_by_key(projected, KEYS, aggregate_by_address)
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(count(when(col(flag), col(KEY))).alias(flag) for flag in flags),
            count(KEY).alias("in_commune"),
        )
        .groupingSets([group_cols, group_cols[:2], group_cols[:1]], *group_cols)
        .agg(
            by_level("all", "departement", "commune").alias("level"),
            *(F.sum(name).alias(name) for name in count_cols),
            by_level(*map(F.sum, [*flags, "in_commune"])).alias("addresses"),
        )
        .select(
            "month", "level", "departement", "commune_insee", *count_cols, "addresses"
        )
    )


def busiest_communes(changes: DataFrame, top: int = 3) -> DataFrame:
    """Return the communes with the most updated or deleted addresses per year and department."""
    commune_counts = (
        changes.filter(col("operation") != INSERT)
        .filter(col("commune_insee").isNotNull() & col(KEY).isNotNull())
        .groupBy(year("day").alias("year"), departement(), "commune_insee")
        .agg(count_distinct(KEY).alias("addresses"))
    )
    order_by = [desc("addresses"), "commune_insee"]
    ranked = top_n_per_group(
        commune_counts, ["year", "departement"], order_by, top, "place"
    )
    return ranked.select("year", "departement", "place", "commune_insee", "addresses")


def spikes(
    changes: DataFrame, days: int = 28, factor: int = 10, least: int = 5
) -> DataFrame:
    """Find days when a department's change count exceeds ``factor`` times its trailing mean.

    The mean covers the preceding ``days`` days. Counts below ``least`` are not reported.
    """
    trailing_window = (
        Window.partitionBy("departement")
        .orderBy(unix_date("day"))
        .rangeBetween(-days, -1)
    )
    daily_count = col("changes")
    return (
        dedup_changes(changes, "day", departement())
        .groupBy("day", "departement")
        .agg(count("*").alias("changes"))
        .withColumn("earlier", coalesce(F.sum("changes").over(trailing_window), lit(0)))
        .filter((daily_count >= least) & (daily_count * days > factor * col("earlier")))
        .filter(datediff("day", first_day(changes)) >= days)
        .select("day", "departement", "changes", (col("earlier") / days).alias("usual"))
    )


def savings(changes: DataFrame) -> DataFrame:
    """Compare the size of the change log with that of full daily snapshots, per month.

    Row size is measured as a CSV line: the bytes of each field plus a one-byte delimiter. Snapshot
    size is a running sum of daily size deltas, so the window covers only one row per day.
    """
    row_bytes = octet_length(concat_ws("", *ADDRESS_FIELDS)) + len(ADDRESS_FIELDS)
    metrics = {"rows": lit(1), "bytes": row_bytes}
    day_window = Window.orderBy("day")

    def live_size(side: str, metric: str) -> Column:
        return when(is_live(f"{side}.operation"), col(side)[metric]).otherwise(0)

    def daily_log_size(metric: str) -> Column:
        return when(col("date") == col("day"), col(f"log_{metric}")).otherwise(0)

    return (
        pair_consecutive_changes(changes.withColumns(metrics), KEYS, list(metrics))
        .groupBy("day")
        .agg(
            *(F.sum(f"current.{metric}").alias(f"log_{metric}") for metric in metrics),
            *(
                F.sum(
                    live_size("current", metric) - live_size("previous", metric)
                ).alias(metric)
                for metric in metrics
            ),
        )
        .withColumns({metric: F.sum(metric).over(day_window) for metric in metrics})
        .withColumn("until", coalesce(date_sub(lead("day").over(day_window), 1), "day"))
        .withColumn("date", explode(sequence("day", "until")))
        .groupBy(_month("date"))
        .agg(
            *(
                F.sum(daily_log_size(metric)).alias(f"log_{metric}")
                for metric in metrics
            ),
            *(F.sum(metric).alias(f"full_{metric}") for metric in metrics),
        )
        .withColumn("saving", 1 - try_divide("log_bytes", "full_bytes"))
    )
