"""Monitoring reports over the change stream.

Spark maintains the running counts and, in update mode, emits only those changed by a batch. These
are upserted into the stored report. Counts increase monotonically, so the highest is the latest
and replays are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    flatten,
    inline,
    lag,
    struct,
    weekday,
)
from pyspark.sql.streaming import StreamingQuery

from snapledger.functions.address import departement
from snapledger.schema import DELETE
from snapledger.sources.workspace import create_scratch_workspace
from snapledger.streaming.dedup import dedup_by_id
from snapledger.streaming.runner import start
from snapledger.streaming.upserts import UpsertTable


class WeeklyCounts:
    """Counts of all and late changes (written after their day) by week, department and operation."""

    GROUP = ("week_start", "departement", "operation")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = UpsertTable(spark, path, self.GROUP, order=["changes"])

    def read(self) -> DataFrame:
        return self._table.read()

    def start(
        self, changes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the weekly aggregation, handling late and duplicate changes."""
        projected_df = changes_df.select(
            "change_id",
            date_sub("day", weekday("day")).alias("week_start"),
            departement(),
            "operation",
            (col("written_at").cast("date") > col("day")).alias("late"),
        )
        counts_df = (
            dedup_by_id(projected_df, "change_id")
            .groupBy(*self.GROUP)
            .agg(count("*").alias("changes"), count_if("late").alias("late_changes"))
        )
        return _start_updates(
            counts_df, self._table.upsert, self._table.path, trigger_interval
        )


class EditSessions:
    """Edit sessions per commune: sequences of changes at most ``max_gap_days`` apart.

    Each commune is stored as one row with its daily counts and sessions, both bounded by the number
    of calendar days. Each batch recomputes the sessions of the communes it affects, so a
    late-arriving day can merge two sessions.
    """

    def __init__(self, spark: SparkSession, path: str, max_gap_days: int = 7) -> None:
        self._table = UpsertTable(spark, path, ["commune_insee"], order=["total"])
        self._max_gap_days = max_gap_days

    def read(self) -> DataFrame:
        return self._table.read().select("commune_insee", inline("sessions"))

    def start(
        self, changes_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume sessionizing the stream, handling late and duplicate changes."""
        projected_df = changes_df.filter(col("commune_insee").isNotNull()).select(
            "change_id",
            "commune_insee",
            "day",
            (col("operation") == DELETE).alias("deleted"),
        )
        counts = struct(
            "day", count("*").alias("changes"), count_if("deleted").alias("deletions")
        )
        daily_groups = dedup_by_id(projected_df, "change_id").groupBy(
            "commune_insee", "day"
        )
        updates_df = daily_groups.agg(array(counts).alias("days")).drop("day")
        return _start_updates(
            updates_df, self._update, self._table.path, trigger_interval
        )

    def _update(self, updates_df: DataFrame) -> None:
        combined_df = (
            self._table.stored_for(updates_df)
            .select(*updates_df.columns)
            .union(updates_df)
        )
        commune_window = Window.partitionBy("commune_insee").orderBy("day")
        is_session_start = (
            datediff("day", lag("day").over(commune_window)) > self._max_gap_days
        )
        session = struct(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.sum("changes").alias("changes"),
            F.sum("deletions").alias("deletions"),
        )
        self._table.upsert(
            combined_df.repartition("commune_insee")
            .select("commune_insee", inline("days"))
            .groupBy("commune_insee", "day")
            .agg(
                F.max("changes").alias("changes"), F.max("deletions").alias("deletions")
            )
            .withColumn("opens", is_session_start)
            .withColumn("number", count_if("opens").over(commune_window))
            .groupBy("commune_insee", "number")
            .agg(
                session.alias("session"),
                collect_list(struct("day", "changes", "deletions")).alias("days"),
            )
            .groupBy("commune_insee")
            .agg(
                flatten(collect_list("days")).alias("days"),
                collect_list("session").alias("sessions"),
                F.sum("session.changes").alias("total"),
            )
        )


def _start_updates(
    counts_df: DataFrame,
    update_fn: Callable[[DataFrame], None],
    output_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with create_scratch_workspace(batch_df.sparkSession, "batch") as workspace:
            update_fn(workspace.keep(batch_df))

    return start(
        counts_df.writeStream.outputMode("update").foreachBatch(process_batch),
        output_dir,
        trigger_interval,
    )
