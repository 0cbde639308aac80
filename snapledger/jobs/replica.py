"""Keep a downstream replica of the table in sync with the change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, xxhash64

from snapledger.days import parse_day
from snapledger.errors import MissingDataError
from snapledger.functions.rows import image
from snapledger.operators.dedup import dedup_by_key
from snapledger.operators.prefilter import prefilter_by_keys
from snapledger.operators.replay import (
    apply_changes,
    change_order_columns,
    get_latest_changes,
)
from snapledger.schema import KEYS
from snapledger.sources.swap_table import DoubleBufferedTable

CHANGE_ID_PREFIX = "change_id="


def store_replica(
    df: DataFrame, path: str, refreshed_on: date | str, keys: Sequence[str] = KEYS
) -> DoubleBufferedTable:
    """Initialize a replica from data as of ``refreshed_on``, keeping the first row per key."""
    replica = DoubleBufferedTable(df.sparkSession, path)
    deduped_df = dedup_by_key(df, keys).withColumn("origin", lit("replica"))
    replica.replace(deduped_df, parse_day(refreshed_on).isoformat())
    return replica


def refresh_replica(
    replica: DoubleBufferedTable, changes: DataFrame, keys: Sequence[str] = KEYS
) -> date:
    """Merge the changes logged since the last refresh, and return the replica's new as-of date.

    The first refresh has only a date to go on, so it applies the changes dated after it. It records
    a high-water mark, so later refreshes also pick up late-arriving and corrected changes of any
    date. The mark and the rows are published atomically: an interrupted run leaves either the old
    or the new version, and repeating a completed run is a no-op. ``origin`` records each row's
    source.
    """
    published = replica.find()
    if published is None:
        raise MissingDataError(f"there is no replica at {replica.folder}")
    day, _, old_watermark = published.version.partition(" ")
    replica_df = replica.read(published)
    refreshed_on = parse_day(day)
    last_day, watermark = _get_high_water_mark(changes, keys)
    if last_day is None or watermark == old_watermark:
        return refreshed_on
    if not old_watermark:
        pending_changes = changes.filter(col("day") > refreshed_on)
    elif watermark.startswith(CHANGE_ID_PREFIX) and old_watermark.startswith(
        CHANGE_ID_PREFIX
    ):
        new_changes = changes.filter(
            col("change_id") > int(old_watermark.removeprefix(CHANGE_ID_PREFIX))
        )
        changed_keys = new_changes.select(image(keys).alias("_touched")).distinct()
        latest_changes = get_latest_changes(
            prefilter_by_keys(changes, keys, new_changes), keys
        )
        pending_changes = latest_changes.join(
            changed_keys, image(keys) == col("_touched"), "left_semi"
        )
    else:
        # A log without ids is corrected by rewriting days, which can remove changes: replay it all.
        replica_df = replica_df.filter("origin = 'replica'")
        pending_changes = changes
    as_of = max(refreshed_on, last_day)
    merged_df = apply_changes(
        replica_df, pending_changes.withColumn("origin", lit("log")), keys
    )
    replica.replace(merged_df, f"{as_of} {watermark}")
    return as_of


def _get_high_water_mark(
    changes: DataFrame, keys: Sequence[str]
) -> tuple[date | None, str]:
    """Return the log's last day and high-water mark: max ``change_id``, or a digest as fallback."""
    if dict(changes.dtypes).get("change_id") == "bigint":
        stats = changes.agg(
            F.max("day"), F.max("change_id"), count_if(isnull("change_id"))
        )
        last_day, max_id, null_id_count = stats.first()
        if not null_id_count:
            return last_day, f"{CHANGE_ID_PREFIX}{max_id}"
    digest_cols = [*keys, *change_order_columns(changes.drop("change_id"))]
    last_day, digest = changes.agg(
        F.max("day"), F.sum(xxhash64(*digest_cols).cast("decimal(38)"))
    ).first()
    return last_day, f"digest={digest}"
