"""Approximate aggregations that shuffle bounded-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    percentile_approx,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    unix_date,
    when,
    xxhash64,
    year,
)

from snapledger.functions.address import departement
from snapledger.functions.parsing import parse_strict_date
from snapledger.functions.rows import is_live
from snapledger.operators.dedup import dedup_changes
from snapledger.operators.totals import first_day
from snapledger.schema import ADDRESS_FIELDS, KEY

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
# 2**15 retained hashes: at most 256 KB, with a standard error of 0.003 in Jaccard similarity.
THETA_PRECISION = 15
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# A tile (a pair of blocks) holds 8 MB of sketches and requires 256 comparisons.
BLOCK_DAYS = 16
TILES_PER_TASK = 8


def _distinct_sketch(column: str) -> Column:
    # Hash values first: the sketch ignores empty strings, which must count as a distinct value.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), HLL_PRECISION
    )


def estimate_department_counts(files: DataFrame) -> DataFrame:
    """Estimate distinct addresses and communes per day and department from the raw files."""
    return files.groupBy("day", departement()).agg(
        count("*").alias("row_count"),
        hll_sketch_estimate(_distinct_sketch(KEY)).alias("addresses"),
        hll_sketch_estimate(_distinct_sketch("commune_insee")).alias("communes"),
    )


def build_changed_key_sketches(changes: DataFrame) -> DataFrame:
    """Build daily row counts and HLL sketches of changed keys, mergeable over any date range."""
    return changes.groupBy("day").agg(
        count("*").alias("log_rows"), _distinct_sketch(KEY).alias("sketch")
    )


def estimate_rolling_changed_keys(
    sketches: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count rows and estimate distinct keys over a trailing window ending on each calendar day."""
    calendar = sketches.agg(sequence(F.min("day"), F.max("day")).alias("days")).select(
        explode("days").alias("day")
    )
    rolling_counts = (
        sketches.withColumn(
            "day", explode(sequence("day", date_add("day", window_days - 1)))
        )
        .groupBy("day")
        .agg(
            F.sum("log_rows").alias("log_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
        )
    )
    return calendar.join(rolling_counts, "day", "left").fillna(0)


def publication_lag(changes: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag in days from edit to publication, by year and source.

    The initial load is excluded because it contains pre-existing records.
    """
    lag = datediff("day", parse_strict_date("date_der_maj"))
    eligible_changes = changes.filter(
        is_live() & (col("day") > first_day(changes)) & (lag >= 0)
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return (
        dedup_changes(
            eligible_changes, year("day").alias("year"), "source", lag.alias("lag")
        )
        .groupBy("year", "source")
        .agg(
            count("*").alias("changes"),
            percentile_approx("lag", list(quantiles.values()), QUANTILE_ACCURACY).alias(
                "lags"
            ),
        )
        .withColumns({name: col("lags")[i] for i, name in enumerate(quantiles)})
        .drop("lags")
    )


def build_content_sketches(files: DataFrame) -> DataFrame:
    """Build a Theta sketch of each daily file's distinct rows for comparison across days."""
    # xxhash64 skips nulls, so include a null indicator for each field.
    row_hash = xxhash64(
        *(expr for name in ADDRESS_FIELDS for expr in (isnull(name), name))
    )
    sketches = files.groupBy("day").agg(
        theta_sketch_agg(row_hash, THETA_PRECISION).alias("sketch")
    )
    # A self-union trims the sketch to its smallest hashes, making it independent of row order.
    return sketches.withColumn(
        "sketch", theta_union("sketch", "sketch", THETA_PRECISION)
    )


def overlaps(sketches: DataFrame, block_days: int = BLOCK_DAYS) -> DataFrame:
    """Estimate the Jaccard similarity of the distinct rows for every pair of days.

    Days are grouped into blocks and the join is partitioned by block pair, so each sketch is
    shuffled once per block rather than once per compared day.
    """
    block = floor(unix_date("day") / block_days)
    block_ids = [
        block_id for (block_id,) in sketches.select(block).distinct().collect()
    ]
    other_block = explode(lit(block_ids).cast("array<long>"))
    n_tiles = len(block_ids) * (len(block_ids) + 1) // 2

    def replicate_to_tiles(side: str, other_side: str) -> DataFrame:
        side_df = sketches.select("day", "sketch", block).toDF(
            f"{side}_day", side, f"{side}_block"
        )
        replicated = side_df.withColumn(f"{other_side}_block", other_block).filter(
            "old_block <= new_block"
        )
        return replicated.repartition(
            n_tiles // TILES_PER_TASK + 1, "old_block", "new_block"
        )

    union = theta_union("old", "new", THETA_PRECISION)
    # Restrict the intersection to the union's sample so the ratio is a valid proportion.
    intersection = theta_intersection(union, theta_intersection("old", "new"))
    jaccard = theta_sketch_estimate(intersection) / theta_sketch_estimate(union)
    return (
        replicate_to_tiles("old", "new")
        .join(
            replicate_to_tiles("new", "old").hint("merge"), ["old_block", "new_block"]
        )
        .filter("old_day < new_day")
        .select("old_day", "new_day", jaccard.alias("overlap"))
    )
