"""Detect hot keys and mitigate data skew in joins and per-key transforms."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
)

from snapledger.functions.rows import quoted
from snapledger.operators.prefilter import get_max_broadcast_keys
from snapledger.sources.workspace import checkpoint_to_scratch

HOT_ROWS_SETTING = "spark.snapledger.hotKeyRows"
DEFAULT_HOT_ROWS = 10_000
# Below this many rows per bucket, the overhead of splitting a key outweighs the benefit.
SMALLEST_PART = 500
SALTS = 256

Transform = Callable[[DataFrame], DataFrame]


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is always treated as hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def salt(*columns: str, salts: int | Column = SALTS) -> Column:
    """Hash ``columns`` to a salt in ``[0, salts)`` that is deterministic across task retries."""
    return pmod(F.hash(*columns), lit(salts))


@dataclass(frozen=True)
class KeyDistribution:
    """A dataset's total row count and its hot keys, which have too many rows for one task.

    ``hot`` holds the hash of each hot key and the number of salt buckets it needs. It remains a
    DataFrame regardless of size, and affects only partitioning, never results.
    """

    keys: Sequence[str]
    rows: int
    hot_keys: int = 0
    hot: DataFrame | None = None

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], count_col: str = "count"
    ) -> KeyDistribution:
        """Build a distribution from precomputed ``counts``, which must have one row per key."""
        hashed = counts.select(
            xxhash64(*keys).alias("_key"), col(count_col).alias("count")
        )
        return _distribution_from_counts(hashed, keys)

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether each row's key is hot."""
        return (
            self._with_parts(rows)
            .withColumn(flag_col, col("_parts") > 1)
            .drop("_parts")
        )

    def deal(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Add a salt column that splits each hot key into buckets. All other rows get salt 0."""
        row_salt = salt(*map(quoted, rows.columns), salts=col("_parts"))
        salt_expr = when(col("_parts") > 1, row_salt).otherwise(0)
        return self._with_parts(rows).withColumn(salt_col, salt_expr).drop("_parts")

    def repeat(self, lookup: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each hot key's ``lookup`` rows for every salt that ``deal`` can assign to it."""
        salts = explode(sequence(lit(0), col("_parts") - 1))
        return self._with_parts(lookup).withColumn(salt_col, salts).drop("_parts")

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        if self.hot is None:
            return rows.withColumn("_parts", lit(1))
        hashed = rows.withColumn("_key", xxhash64(*self.keys))
        if self.hot_keys <= get_max_broadcast_keys(rows.sparkSession):
            joined = hashed.join(broadcast(self.hot), "_key", "left")
        else:
            # This join is itself skewed by the hot keys, so salt all rows uniformly.
            replicated = self.hot.withColumn(
                "_lane", explode(sequence(lit(0), lit(SALTS - 1)))
            )
            salted = hashed.withColumn("_lane", salt(*map(quoted, rows.columns)))
            joined = salted.join(replicated, ["_key", "_lane"], "left")
        return joined.select(
            *map(quoted, rows.columns), nvl("_parts", lit(1)).alias("_parts")
        )


def measure_spread(
    rows: DataFrame, keys: Sequence[str], keep: Transform = checkpoint_to_scratch
) -> KeyDistribution:
    """Compute the key distribution. Triggers a job that reads only the keys and aggregates map-side.

    A key is hot if its row count exceeds ``get_hot_key_threshold``. Unless the threshold is set
    explicitly, so is any key that would fill a partition alone. ``keep`` materializes the hot keys.
    """
    return _distribution_from_counts(
        rows.groupBy(xxhash64(*keys).alias("_key")).count(), keys, keep
    )


def _distribution_from_counts(
    counts: DataFrame, keys: Sequence[str], keep: Transform = checkpoint_to_scratch
) -> KeyDistribution:
    spark = counts.sparkSession
    total_rows, max_key_rows = counts.agg(F.sum("count"), F.max("count")).first()
    if total_rows is None:
        return KeyDistribution(list(keys), 0)
    threshold = get_hot_key_threshold(spark)
    if spark.conf.get(HOT_ROWS_SETTING, None) is None:
        rows_per_partition = total_rows // int(
            spark.conf.get("spark.sql.shuffle.partitions")
        )
        threshold = min(threshold, max(rows_per_partition, SMALLEST_PART))
    if max_key_rows <= threshold:
        return KeyDistribution(list(keys), total_rows)
    num_buckets = ceil(col("count") / threshold).cast("int").alias("_parts")
    hot_keys_df = keep(
        counts.filter(col("count") > threshold).select("_key", num_buckets)
    )
    return KeyDistribution(list(keys), total_rows, hot_keys_df.count(), hot_keys_df)


def transform_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    steps: Transform,
    hot_steps: Transform | None = None,
    ranged: bool = False,
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Apply a chain of per-key ``steps``, using a single shuffle for keys that are not hot.

    Regular keys are shuffled once, and every aggregation or window in ``steps`` reuses that
    partitioning. Hot keys bypass the shuffle and use ``hot_steps``, which must produce the same
    result without moving all of a key's rows to one task, by first splitting them into bounded
    groups (e.g. one row per day). If ``steps`` already does this, ``hot_steps`` can be omitted. The
    result for one key must not depend on any other key. ``ranged`` uses range partitioning to
    colocate adjacent keys, at the cost of an extra scan. Pass ``spread`` to reuse a key
    distribution computed for these rows or their source table.
    """

    def repartition_by_key(df: DataFrame) -> DataFrame:
        return df.repartitionByRange(*keys) if ranged else df.repartition(*keys)

    spread = spread or measure_spread(rows, keys)
    if not spread.hot_keys:
        return steps(repartition_by_key(rows))
    flagged = spread.mark(rows, "_hot")
    regular_rows, hot_rows = (
        flagged.filter(predicate).drop("_hot") for predicate in ("NOT _hot", "_hot")
    )
    return steps(repartition_by_key(regular_rows)).unionByName(
        (hot_steps or steps)(hot_rows)
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    spread: KeyDistribution | None = None,
) -> DataFrame:
    """Perform an inner or left join, salting any join keys that are hot in ``rows``.

    Each hot key is split across tasks in proportion to its row count, and only the ``lookup`` rows
    for hot keys are replicated. Pass ``spread`` to reuse a key distribution computed for the ``on``
    columns or a subset of them.
    """
    spread = spread or measure_spread(rows, on)
    if not spread.hot_keys:
        return rows.join(lookup, list(on), how)
    salted = spread.deal(rows, "_salt")
    replicated = spread.repeat(lookup, "_salt")
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def two_sided_salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    keep: Transform = checkpoint_to_scratch,
) -> DataFrame:
    """Perform a salted inner join that handles skewed join keys on either or both sides."""
    left_distribution = measure_spread(left, on, keep)
    right_distribution = measure_spread(right, on, keep)
    left = right_distribution.repeat(left_distribution.deal(left, "_across"), "_along")
    right = left_distribution.repeat(
        right_distribution.deal(right, "_along"), "_across"
    )
    return left.join(right, [*on, "_across", "_along"]).drop("_across", "_along")
