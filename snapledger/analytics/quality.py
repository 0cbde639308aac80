"""Data quality checks for the completeness and day-to-day consistency of daily files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    conv,
    count,
    count_if,
    equal_null,
    lag,
    length,
    lit,
    struct,
    substring,
    when,
)

from snapledger.functions.address import departement
from snapledger.functions.rows import fingerprint
from snapledger.operators.dedup import dedup_by_key
from snapledger.operators.series import build_file_calendar, link_adjacent_snapshots
from snapledger.schema import ADDRESS_FIELDS, KEY, KEYS

# Fifteen hex digits are the most that always fit a signed 64-bit integer.
CHECKSUM_DIGITS = 15


def count_missing_by_department(
    files: DataFrame, max_missing_share: float = 0.5
) -> DataFrame:
    """Count the addresses in each file that are missing from the next, by department.

    Losing more than ``max_missing_share`` suggests a truncated file rather than real deletions.
    """
    linked = link_adjacent_snapshots(
        files.withColumn("departement", departement()), KEYS, ["departement"]
    )
    return (
        linked.filter(col("next_day").isNotNull())
        .groupBy(col("next_day").alias("day"), "after.departement")
        .agg(
            count("*").alias("previous_addresses"),
            count_if("vanishes").alias("missing"),
        )
        .withColumn("missing_share", col("missing") / col("previous_addresses"))
        .withColumn("suspect", col("missing_share") > max_missing_share)
    )


def profile_fields(files: DataFrame) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max lengths per field and daily file.

    Grouping by value first distributes each field across tasks and aggregates frequent values
    map-side.
    """
    values = files.unpivot("day", list(ADDRESS_FIELDS), "field", "value")
    return (
        values.groupBy("day", "field", "value")
        .count()
        .groupBy("day", "field")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(col("value").isNull(), col("count")).otherwise(0)).alias(
                "null_count"
            ),
            count("value").alias("distinct_values"),
            F.min(length("value")).alias("min_length"),
            F.max(length("value")).alias("max_length"),
        )
    )


def check_against_register(snapshot: DataFrame, communes: DataFrame) -> DataFrame:
    """Flag unlisted, empty and merged communes, and count name mismatches against the register."""
    register = communes.select(
        "commune_insee", col("commune_nom").alias("listed_name"), "merged_into"
    )
    name_mismatches = when(equal_null("commune_nom", "listed_name"), 0).otherwise(
        col("count")
    )
    commune_counts = (
        snapshot.groupBy("commune_insee", "commune_nom")
        .count()
        .join(register, "commune_insee", "left")
        .groupBy("commune_insee")
        .agg(
            F.sum("count").alias("addresses"),
            F.sum(name_mismatches).alias("other_names"),
        )
    )
    is_listed = col("listed_name").isNotNull()
    status = (
        when(~is_listed, "unlisted")
        .when(col("addresses").isNull(), "empty")
        .when(col("merged_into").isNotNull(), "merged")
        .otherwise("ok")
    )
    return commune_counts.join(register, "commune_insee", "full").select(
        "commune_insee",
        status.alias("status"),
        coalesce("addresses", lit(0)).alias("addresses"),
        when(is_listed, coalesce("other_names", lit(0))).alias("other_names"),
    )


def compute_commune_checksums(files: DataFrame) -> DataFrame:
    """Compute an order-independent checksum and a ``changed`` flag per day and commune.

    Comparing checksums locates differences between replicas without transferring rows.
    """
    digest = conv(substring(fingerprint(ADDRESS_FIELDS), 1, CHECKSUM_DIGITS), 16, 10)
    digests = files.select(
        "day", KEY, "line_id", "commune_insee", digest.cast("long").alias("digest")
    )
    previous_state = lag(struct("day", "addresses", "checksum")).over(
        Window.partitionBy("commune_insee").orderBy("day")
    )
    expected_previous_state = struct(
        col("previous_day").alias("day"), "addresses", "checksum"
    )
    is_unchanged = previous_state.eqNullSafe(expected_previous_state)
    return (
        dedup_by_key(digests, ["day", KEY])
        .groupBy("day", "commune_insee")
        .agg(count("*").alias("addresses"), bit_xor("digest").alias("checksum"))
        .join(build_file_calendar(files), "day")
        .withColumn("changed", ~is_unchanged)
        .drop("previous_day", "next_day")
    )
