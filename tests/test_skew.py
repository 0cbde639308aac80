"""Tests that hot keys are detected and distributed across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    date_sub,
    greatest,
    lag,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from snapledger.operators.asof import join_as_of
from snapledger.operators.prefilter import MAX_BROADCAST_KEYS_CONF, prefilter_by_keys
from snapledger.operators.sequence import pair_consecutive_changes, with_previous
from snapledger.operators.skew import (
    HOT_ROWS_SETTING,
    transform_by_key,
    measure_spread,
    salted_join,
)
from snapledger.session import override_settings
from tests.support import row_multiset, make_df, get_physical_plan

ROWS = 30_000

pytestmark = pytest.mark.usefixtures("low_hot_key_limit", "fixed_partitions")


@pytest.fixture
def fixed_partitions(spark):
    """Disable AQE and automatic broadcast joins so the operators must handle skew themselves."""
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
    }
    with override_settings(spark, settings):
        yield


def make_skewed_df(spark, hot_key):
    """Build a DataFrame where a third of the rows share one key, mostly on a single day."""
    row_id = col("id")
    return spark.range(ROWS).select(
        when(row_id % 3 == 0, hot_key)
        .otherwise((row_id % 9_001).cast("string"))
        .alias("k"),
        date_from_unix_date(greatest(row_id % 50 - 45, lit(0)).cast("int")).alias(
            "day"
        ),
        (row_id * 7 - 50_000).alias("change_id"),
    )


def get_max_partition_share(df):
    sizes_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    return max(size for _, size, _ in sizes_df.collect()) / ROWS


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_marks_only_hot_key(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    spread = measure_spread(df, ["k"])
    assert (spread.rows, spread.hot_keys) == (ROWS, 1)
    assert (
        spread.mark(df, "hot")
        .filter(col("k").eqNullSafe(hot_key) != col("hot"))
        .isEmpty()
    )


def test_uniform_distribution_has_no_hot_keys(spark):
    assert not measure_spread(spark.range(500_000), ["id"]).hot_keys


def test_salting_replicates_only_hot_keys_with_minimal_fanout(spark):
    df = spark.range(100 * 12_000).select((col("id") % 100).alias("k"))
    with override_settings(spark, {HOT_ROWS_SETTING: "10000"}):
        spread = measure_spread(df, ["k"])
    assert spread.repeat(spark.range(500_000).toDF("k"), "salt").count() == 500_100


def test_detects_thousands_of_hot_keys(spark):
    df = spark.range(2_000 * 41).select((col("id") % 2_000).alias("k"))
    assert measure_spread(df, ["k"]).hot_keys == 2_000


@pytest.mark.parametrize("hot_key", ["hot", None])
def test_with_previous_matches_lag_without_partition_skew(spark, hot_key):
    df = make_skewed_df(spark, hot_key)
    value = nullif(col("change_id") % 11, lit(0))
    window = Window.partitionBy("k").orderBy("day", "change_id")
    baseline_df = df.withColumn("p", lag(value).over(window))
    skew_aware_df = transform_by_key(
        df, ["k"], lambda part: with_previous(part, ["k"], value, "p")
    )
    assert row_multiset(skew_aware_df) == row_multiset(baseline_df)
    assert get_max_partition_share(baseline_df) > 0.33
    assert get_max_partition_share(skew_aware_df) < 0.1


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("most_broadcast", ["0", "1"])
def test_salted_join_distributes_hot_key_across_partitions(spark, how, most_broadcast):
    df = make_skewed_df(spark, "hot")
    lookup_df = make_df(spark, [("hot", 1), ("7", 2), ("absent", 3)], "k string, v int")
    with override_settings(spark, {MAX_BROADCAST_KEYS_CONF: most_broadcast}):
        joined_df = salted_join(df, lookup_df, ["k"], how)
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == (
        most_broadcast == "1"
    )
    assert row_multiset(joined_df) == row_multiset(df.join(lookup_df, "k", how))
    assert get_max_partition_share(joined_df) < 0.1


@pytest.mark.parametrize("hot_key", ["hot", None])
@pytest.mark.parametrize("operator", ["pairs", "as of"])
def test_skew_aware_path_matches_baseline(spark, hot_key, operator):
    df = make_skewed_df(spark, hot_key).withColumn("operation", lit("UPDATE"))
    changes_df = df.union(df.filter(col("change_id") % 5 == 0))

    def run_operator():
        if operator == "pairs":
            return pair_consecutive_changes(changes_df, ["k"], ["change_id"])
        requests_df = changes_df.select(
            "k", "change_id", date_sub("day", 1).alias("as_of")
        )
        return join_as_of(requests_df, changes_df, ["k"], "as_of", ["change_id"])

    skew_aware_df = run_operator()
    with override_settings(spark, {HOT_ROWS_SETTING: str(10 * ROWS)}):
        baseline_df = run_operator()
    assert row_multiset(skew_aware_df) == row_multiset(baseline_df)
    assert get_max_partition_share(baseline_df) > 0.33
    assert get_max_partition_share(skew_aware_df) < 0.1


def test_prefilter_applies_only_within_broadcast_key_limit(spark):
    df = make_skewed_df(spark, None)
    keys_df = make_df(spark, [(None,), ("7",), ("7",)], "k string")
    with override_settings(spark, {MAX_BROADCAST_KEYS_CONF: "2"}):
        assert row_multiset(prefilter_by_keys(df, ["k"], keys_df)) == row_multiset(
            df.filter("k IS NULL OR k = '7'")
        )
    with override_settings(spark, {MAX_BROADCAST_KEYS_CONF: "1"}):
        assert prefilter_by_keys(df, ["k"], keys_df) is df
