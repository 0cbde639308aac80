"""Snapshot integration plans, from the initial load to an end-to-end CLI run."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from snapledger import cli
from snapledger.jobs.guard import integrate_with_validation
from snapledger.jobs.integration import (
    integrate_day,
    integrate_days,
    integrate_delivered_files,
)
from snapledger.jobs.maintenance import backfill_day, import_log
from snapledger.jobs.status import build_daily_summary, find_snapshot_mismatches
from snapledger.operators.series import collect_distinct_days, filter_by_day
from snapledger.schema import ADDRESS_FIELDS
from snapledger.sources import tables
from snapledger.sources.changelog import ChangeLog
from snapledger.sources.store import Store
from snapledger.sources.workspace import create_scratch_workspace

LOGGED_COLUMNS = (*ADDRESS_FIELDS, "hash_value")

_PAIR_COUNTS = ("old_addresses", "new_addresses", "insertions", "deletions", "updates")
_PAIRS = pa.schema(
    {"old_day": pa.date32(), "new_day": pa.date32()}
    | dict.fromkeys(_PAIR_COUNTS, pa.int64())
)


def create_empty_store(spark: SparkSession, strict: bool = False) -> Store:
    """Create an empty store in a scratch workspace."""
    return Store(
        spark, create_scratch_workspace(spark, "store").folder.uri, strict=strict
    )


def create_populated_store(snapshots: DataFrame, days: Sequence[date]) -> Store:
    """Create a store and integrate the snapshots for ``days``, one run per day."""
    store = create_empty_store(snapshots.sparkSession)
    for day in days:
        integrate_day(store, day, filter_by_day(snapshots, day))
    return store


def read_logged_changes(
    log: ChangeLog,
    days: Sequence[date] | None = None,
    columns: Sequence[str] = LOGGED_COLUMNS,
) -> DataFrame:
    """Read the logged changes for consecutive ``days`` (default: all) with a fixed schema."""
    days = log.days() if days is None else days
    null_exprs = (f"string(NULL) AS `{name}`" for name in ("operation", *columns))
    empty_df = log.spark.range(0).selectExpr("date(NULL) AS day", *null_exprs)
    if not days:
        return empty_df
    changes = empty_df.unionByName(
        log.read(days[0], days[-1]), allowMissingColumns=True
    )
    return changes.select(*empty_df.columns)


def integrate_first_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest snapshot into an empty store, logging every address as an insert."""
    snapshots = tables.snapshots(spark, data_dir)
    return read_logged_changes(
        create_populated_store(snapshots, collect_distinct_days(snapshots)[:1]).log
    )


def integrate_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load of the latest snapshot into a store that holds the previous one."""
    snapshots = tables.snapshots(spark, data_dir)
    days = collect_distinct_days(snapshots)
    return read_logged_changes(
        create_populated_store(snapshots, days[-2:]).log, days[-1:]
    )


def integrate_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all archived daily snapshots in a single pass."""
    store = create_empty_store(spark)
    integrate_days(store, tables.snapshots(spark, data_dir))
    return read_logged_changes(store.log)


def integrate_after_lost_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate the earliest snapshot into a store left with only the prior years' change log."""
    snapshots = tables.snapshots(spark, data_dir)
    store = create_empty_store(spark)
    incoming_days = collect_distinct_days(snapshots)[:1]
    if incoming_days:
        (day,) = incoming_days
        import_log(
            tables.changes(spark, data_dir).filter(col("day") < day),
            store.log.folder.uri,
        )
        integrate_day(store, day, filter_by_day(snapshots, day))
    return read_logged_changes(store.log, incoming_days)


def integrate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate raw CSV deliveries as received, handling reruns, invalid dates and schema drift."""
    store = create_empty_store(spark)
    integrate_delivered_files(
        store,
        tables.deliveries(spark, data_dir),
        tables.delivery_lines(spark, data_dir),
    )
    return read_logged_changes(
        store.log, columns=(*ADDRESS_FIELDS, "voie_nom_regional", "hash_value")
    )


def integrate_with_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate snapshots, skipping any missing most of a department, and summarize stored days."""
    store = create_empty_store(spark)
    integrate_with_validation(store, tables.snapshots(spark, data_dir))
    return build_daily_summary(store)


def publish_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each daily run's snapshot to a fixed path and read back the final one."""
    snapshots = tables.snapshots(spark, data_dir)
    workspace = create_scratch_workspace(spark, "store")
    store = Store(spark, workspace.path("store"), latest_path=workspace.path("current"))
    for day in (days := collect_distinct_days(snapshots)):
        integrate_day(store, day, filter_by_day(snapshots, day))
    if not days:
        return read_logged_changes(store.log).select(*LOGGED_COLUMNS)
    return spark.read.parquet(store.latest_path)


def replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrections a rebuilt dump needs for changes the fingerprint comparison missed."""
    store = create_empty_store(spark)
    if integrate_days(store, tables.snapshots(spark, data_dir)):
        corrections = find_snapshot_mismatches(Store(spark, store.root, strict=True))
    else:
        corrections = read_logged_changes(store.log)
    return corrections.select("operation", *ADDRESS_FIELDS)


def backfill_late_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the third snapshot after all others and return the two rewritten day partitions."""
    snapshots = tables.snapshots(spark, data_dir)
    store = create_empty_store(spark, strict=True)
    rewritten_days = collect_distinct_days(snapshots)[2:4]
    if rewritten_days:
        late_day = rewritten_days[0]
        integrate_days(store, snapshots.filter(col("day") != late_day))
        backfill_day(store, late_day, filter_by_day(snapshots, late_day))
    return read_logged_changes(store.log, rewritten_days, ADDRESS_FIELDS)


def full_cycle_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CLI end to end: integrate each day, report, rebuild each day and diff the dumps."""
    archive_path = tables.table_path(data_dir, "address_snapshots")
    workspace = create_scratch_workspace(spark, "cycle")
    store_args = ("--store", workspace.path("store"))
    days = collect_distinct_days(tables.snapshots(spark, data_dir))
    dump_paths = [workspace.path(f"dump-{day}") for day in days]

    for day in days:
        cli.run(
            spark, "integration", day, archive_path, "--format", "archive", *store_args
        )
    cli.run(spark, "report", *store_args)
    from_dump_args = ()
    for day, dump_path in zip(days, dump_paths):
        cli.run(spark, "recompute", day, dump_path, *from_dump_args, *store_args)
        from_dump_args = ("--from-dump", day, dump_path)
    pair_diffs = cli.run(spark, "diff", *dump_paths).result if len(days) > 1 else []

    records = [
        dict(zip(_PAIRS.names, (days[old_idx], days[new_idx], *counts)))
        for old_idx, new_idx, *counts in pair_diffs
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _PAIRS))
