"""Tests for analyses over the log written by integration, which does not store change IDs."""

from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import monotonically_increasing_id

from snapledger import Store, integrate_days
from snapledger.analytics.catalog import LOG_ANALYSES
from snapledger.session import override_settings
from snapledger.sources import tables
from snapledger.sources.workspace import checkpoint_to_scratch
from tests.support import row_multiset


@pytest.fixture(scope="module")
def filled(spark, awkward_dir, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("store")))
    integrate_days(store, tables.snapshots(spark, awkward_dir))
    return store


def test_history_has_unique_change_ids_and_utc_timestamps(spark, filled):
    with override_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        ids, timestamps = zip(
            *filled.history().select("change_id", "written_at").collect()
        )
    assert len(set(ids)) == len(ids) == filled.log.read().count()
    assert abs(datetime.now(UTC) - max(timestamps).replace(tzinfo=UTC)) < timedelta(
        minutes=30
    )


@pytest.mark.parametrize(
    "name", [name for name in LOG_ANALYSES if name != "audit-sample"]
)
def test_analysis_is_independent_of_change_id_assignment(filled, name):
    monotonic_id = monotonically_increasing_id()
    renumbered_df = checkpoint_to_scratch(
        filled.history().withColumn("change_id", monotonic_id)
    )
    actual_df, expected_df = (
        LOG_ANALYSES[name](df) for df in (filled.history(), renumbered_df)
    )
    assert row_multiset(actual_df.drop("change_id")) == row_multiset(
        expected_df.drop("change_id")
    )


def test_audit_sample_is_stable_across_integration_reruns(spark, awkward_dir, filled):
    before = row_multiset(LOG_ANALYSES["audit-sample"](filled.history()))
    integrate_days(filled, tables.snapshots(spark, awkward_dir))
    assert (
        row_multiset(LOG_ANALYSES["audit-sample"](filled.history()))
        == before
        != row_multiset([])
    )
