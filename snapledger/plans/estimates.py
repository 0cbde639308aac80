"""Plans based on sketches and ML models, validated by error tolerance rather than exact equality."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from snapledger.analytics import estimates
from snapledger.models.churn import predict_change_probabilities
from snapledger.models.forecast import forecast_volumes
from snapledger.models.matching import match_replacements
from snapledger.models.restoration import predict_restoration_probabilities
from snapledger.sources import tables
from snapledger.sources.datasets import write_dataset
from snapledger.sources.workspace import create_scratch_workspace


def _materialize_summaries(sketches: DataFrame) -> DataFrame:
    return write_dataset(
        sketches,
        create_scratch_workspace(sketches.sparkSession, "summaries").path("days"),
    )


def approx_distinct_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses and communes per day and department, before deduplication."""
    return estimates.estimate_department_counts(tables.snapshots(spark, data_dir))


def approx_changed_keys_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct addresses changed per rolling 30-day window from stored daily sketches."""
    sketches = estimates.build_changed_key_sketches(tables.changes(spark, data_dir))
    return estimates.estimate_rolling_changed_keys(_materialize_summaries(sketches))


def approx_publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between an edit and its publication in a snapshot, by year and source."""
    return estimates.publication_lag(tables.changes(spark, data_dir))


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the pairwise similarity of daily snapshots from stored daily sketches."""
    sketches = estimates.build_content_sketches(tables.snapshots(spark, data_dir))
    return estimates.overlaps(_materialize_summaries(sketches))


def predict_address_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each address changes in Q4 2024, with the actual outcome."""
    changes = tables.changes(spark, data_dir)
    return predict_change_probabilities(changes, date(2024, 9, 30), date(2024, 12, 31))


def predict_temporary_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict restoration probabilities for July-November 2024 deletes, with the actual outcomes."""
    changes = tables.changes(spark, data_dir)
    return predict_restoration_probabilities(
        changes, date(2024, 7, 1), date(2024, 11, 30)
    )


def match_rekeyed_without_uid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each key deleted from July 2024 onward to its likely replacement, using content only."""
    return match_replacements(tables.changes(spark, data_dir), date(2024, 7, 1))


def forecast_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual change volume for each day of December 2024."""
    return forecast_volumes(
        tables.changes(spark, data_dir), date(2024, 11, 30), date(2024, 12, 31)
    )
