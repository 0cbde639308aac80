"""Plans that rebuild historical table states by replaying the change log."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger.analytics.history import lookup_addresses_as_of
from snapledger.days import parse_day, quarter_ends
from snapledger.functions.delimited import join_fields
from snapledger.jobs.maintenance import import_log
from snapledger.jobs.publish import export_csv
from snapledger.jobs.recompute import Checkpoints, recompute
from snapledger.jobs.replica import refresh_replica, store_replica
from snapledger.jobs.restatement import MonthEndDumps
from snapledger.operators import replay
from snapledger.operators.sequence import build_change_feed
from snapledger.operators.skew import measure_spread
from snapledger.schema import ADDRESS_FIELDS, KEY, KEYS
from snapledger.sources import tables
from snapledger.sources.datasets import write_dataset
from snapledger.sources.workspace import checkpoint_to_scratch, create_scratch_workspace

END_OF_2023 = date(2023, 12, 31)
MID_2024 = date(2024, 6, 30)
REPLICA_REFRESHED_ON = date(2024, 10, 15)


def recompute_dump_at_date(
    spark: SparkSession,
    data_dir: str,
    day: date | str = MID_2024,
    output: str | None = None,
) -> DataFrame:
    """Rebuild the table as of ``day`` from the day-partitioned log and write it as a dump."""
    day = parse_day(day)
    workspace = create_scratch_workspace(spark, "recompute")
    log = import_log(tables.changes(spark, data_dir), workspace.path("log"))
    return recompute(log, day, output or workspace.path("dump")).rows


def recompute_from_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each 2023-2024 quarter-end dump from the previous one and that quarter's changes."""
    workspace = create_scratch_workspace(spark, "checkpoints")
    days = quarter_ends(2023, 2024)
    log = import_log(tables.changes(spark, data_dir), workspace.path("log"))
    checkpoints = Checkpoints(log, workspace.path("dumps"))
    checkpoints.ensure(days)
    return checkpoints.read(days).select("as_of", *ADDRESS_FIELDS)


def recompute_as_known_at(
    spark: SparkSession, data_dir: str, day: date = MID_2024
) -> DataFrame:
    """Rebuild the dump for ``day`` using only changes written by the end of that day."""
    cutoff = datetime.combine(day + timedelta(days=1), time.min)
    return replay.state_as_known_at(tables.changes(spark, data_dir), KEYS, day, cutoff)


def export_dump_as_csv(
    spark: SparkSession, data_dir: str, day: date = MID_2024
) -> DataFrame:
    """Export the full table as of ``day`` to gzip CSV and return each key with its CSV line."""
    snapshot = checkpoint_to_scratch(
        replay.state_as_of(tables.changes(spark, data_dir), KEYS, day)
    )
    export_csv(snapshot, create_scratch_workspace(spark, "export").path("csv"))
    return snapshot.select(KEY, join_fields(ADDRESS_FIELDS).alias("line_text"))


def operation_breakdown(
    spark: SparkSession, data_dir: str, day: date = MID_2024
) -> DataFrame:
    """Count the log rows read to rebuild ``day``, grouped by operation."""
    changes = tables.changes(spark, data_dir).filter(col("day") <= day)
    return replay.count_by_operation(changes).orderBy("operation")


def latest_operation_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest change for every key in the log, including deleted keys."""
    latest = replay.get_latest_changes(tables.changes(spark, data_dir), KEYS)
    return latest.select("change_id", "day", "operation", *ADDRESS_FIELDS, "hash_value")


def net_changes_between_dates(
    spark: SparkSession,
    data_dir: str,
    old_day: date = END_OF_2023,
    new_day: date = MID_2024,
) -> DataFrame:
    """Compute the net changes to the table between ``old_day`` and ``new_day``."""
    return replay.compute_net_changes(
        tables.changes(spark, data_dir), KEYS, old_day, new_day
    )


def lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each point-in-time address lookup against the change log."""
    return lookup_addresses_as_of(
        tables.lookups(spark, data_dir), tables.changes(spark, data_dir)
    )


def address_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history table: one row and validity interval per address version."""
    history = replay.versions(tables.changes(spark, data_dir), KEYS)
    return write_dataset(
        history, create_scratch_workspace(spark, "history").path("versions")
    )


def change_feed_with_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed with before images of the rows that each change replaces or deletes."""
    return build_change_feed(tables.changes(spark, data_dir), KEYS, ADDRESS_FIELDS)


def merge_changes_into_replica(
    spark: SparkSession, data_dir: str, refreshed_on: date = REPLICA_REFRESHED_ON
) -> DataFrame:
    """Merge the changes logged since the last refresh into a stored copy of the replica."""
    path = create_scratch_workspace(spark, "replica").path("copy")
    replica = store_replica(tables.replica(spark, data_dir), path, refreshed_on)
    refresh_replica(replica, tables.changes(spark, data_dir))
    return replica.read()


def restate_published_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections to published month-end dumps caused by late-arriving changes."""
    workspace = create_scratch_workspace(spark, "restate")
    changes = tables.changes(spark, data_dir)
    dumps = MonthEndDumps(spark, workspace.path("dumps"))
    spread = measure_spread(changes, KEYS)
    dumps.publish(changes, as_known_then=True, spread=spread)
    return dumps.restate(changes, workspace.path("corrections"), spread).drop("issue")
