"""Publish month-end dumps and restate them after late-arriving changes."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, to_json, xxhash64

from snapledger.days import month_ends
from snapledger.functions.rows import image, is_live, quoted
from snapledger.operators.diff import align_schemas, detect_changes
from snapledger.operators.prefilter import KeyHashes, prefilter_by_keys
from snapledger.operators.replay import (
    change_order_columns,
    build_month_end_dumps,
    build_month_end_states,
)
from snapledger.operators.series import collect_distinct_days
from snapledger.operators.skew import KeyDistribution, measure_spread
from snapledger.schema import KEYS, content_columns
from snapledger.session import large_partition_settings
from snapledger.sources.changelog import ChangeLog
from snapledger.sources.datasets import check_no_path_overlap, has_data, write_dataset
from snapledger.sources.workspace import checkpoint_to_scratch

logger = logging.getLogger(__name__)


class MonthEndDumps:
    """Full month-end snapshots, stored as plain Parquet in ``day=yyyy-MM-dd`` partitions.

    Storage is backed by ``ChangeLog``, so interrupted writes and rewrites can be resumed.
    Together the dumps are many times larger than the log, so they are written without a shuffle.
    To publish and restate from the same log, measure its key distribution once and pass it to both
    as ``spread``.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = KEYS
    ) -> None:
        self.keys = keys
        self.stored = ChangeLog(spark, path, rebalance=False)

    def publish(
        self,
        changes: DataFrame,
        as_known_then: bool = False,
        until: date = date.max,
        spread: KeyDistribution | None = None,
    ) -> None:
        """Write the missing dumps for months in the log that end on or before ``until``.

        With ``as_known_then``, each dump excludes changes written after its month-end date.
        """
        self._resume()
        start, end = changes.agg(F.min("day"), F.max("day")).first()
        eligible_days = (
            {day for day in month_ends(start, end) if day <= until} if end else set()
        )
        days = sorted(eligible_days.difference(self.stored.days()))
        if days:
            known_on = col("written_at" if as_known_then else "day").cast("date")
            with large_partition_settings(self.stored.spark):
                dumps = build_month_end_dumps(
                    changes, self.keys, known_on, days, spread
                )
                self.stored.write(dumps, days)

    def restate(
        self, changes: DataFrame, output: str, spread: KeyDistribution | None = None
    ) -> DataFrame:
        """Restate the dumps that do not match the log, and return all corrections issued so far.

        A correction holds its dump's ``as_of`` date, an ``operation`` and the data columns. Each
        run that finds corrections writes them to a new ``issue`` partition under ``output`` before
        replacing the affected dumps.
        """
        spark = changes.sparkSession
        check_no_path_overlap(spark, output, self.stored.folder)
        self._resume()
        if self.stored.days():
            self._issue_and_mend(
                changes, output, spread or measure_spread(changes, self.keys)
            )
        template_df = changes.select(*_correction_columns(changes))
        reader = spark.read.schema(template_df.withColumn("issue", lit(0)).schema)
        return reader.parquet(output) if has_data(spark, output) else reader.parquet()

    def _resume(self) -> None:
        with large_partition_settings(self.stored.spark):
            self.stored.resume()

    def _dumps(self, days: Sequence[date]) -> DataFrame:
        return self.stored.read(days[0], days[-1]).filter(col("day").isin(days))

    def _issue_and_mend(
        self, changes: DataFrame, output: str, spread: KeyDistribution
    ) -> None:
        """Write corrections and rewrite the affected dumps.

        Only the months and keys with mismatched checksums are compared in full.
        """
        months, mismatched_keys = self._unbalanced(changes, spread)
        if not months:
            return
        published = prefilter_by_keys(self._dumps(months), self.keys, mismatched_keys)
        filtered_log = prefilter_by_keys(changes, self.keys, mismatched_keys)
        states = build_month_end_states(
            filtered_log, self.keys, col("day"), months[-1], spread
        )
        corrected = states.filter(col("day").isin(months))
        if mismatched_keys.few:
            corrected = checkpoint_to_scratch(corrected)
        corrections = checkpoint_to_scratch(
            detect_changes(published, corrected, ["day", *self.keys])
        )
        if days := collect_distinct_days(corrections):
            output_df = corrections.select(*_correction_columns(changes))
            write_dataset(
                output_df,
                f"{output}/issue={self.stored.revisions([date.max])[date.max]}",
            )
            with large_partition_settings(self.stored.spark):
                self.stored.rewrite(
                    self._mended(corrected, mismatched_keys, days), days
                )
            logger.info("Restated the dumps of %s", ", ".join(map(str, days)))

    def _unbalanced(
        self, changes: DataFrame, spread: KeyDistribution
    ) -> tuple[list[date], KeyHashes]:
        """Return the months and key hashes whose checksums differ between the dumps and the log."""
        published, _ = align_schemas(self.stored.read(), changes)
        row_hash = _content_hash(changes).alias("content")
        last_day = self.stored.days()[-1]
        hashed_log = changes.select(
            *self.keys, *{*change_order_columns(changes), "operation"}, row_hash
        )
        expected = build_month_end_states(
            hashed_log, self.keys, col("day"), last_day, spread
        )
        hashes = expected.unionByName(
            published.select("day", *self.keys, row_hash)
        ).select(
            "day",
            xxhash64(*self.keys).alias("key"),
            xxhash64("day", "content").alias("entry"),
        )
        grouped = hashes.groupingSets([["day"], ["key"]], "day", "key")
        checksum_diffs = grouped.agg(bit_xor("entry").alias("balance")).filter(
            "balance != 0"
        )
        mismatches = checkpoint_to_scratch(checksum_diffs.drop("balance"))
        months, key_hashes = (
            mismatches.select(name).dropna() for name in ("day", "key")
        )
        return collect_distinct_days(months), KeyHashes.counted(key_hashes)

    def _mended(
        self, corrected: DataFrame, mismatched_keys: KeyHashes, days: Sequence[date]
    ) -> DataFrame:
        """Return the dumps for ``days``, replacing mismatched keys' rows with ``corrected`` rows.

        Both sides are filtered by the same key hashes, so a hash collision never drops valid rows.
        If there were too many keys to prefilter the log, ``corrected`` already holds the full dumps.
        """
        replacement_df = corrected.filter(col("day").isin(days)).hint(
            "rebalance", "day"
        )
        if not mismatched_keys.few:
            return replacement_df
        unchanged_df = mismatched_keys.join(self._dumps(days), self.keys, "left_anti")
        return unchanged_df.unionByName(replacement_df, allowMissingColumns=True)


def _correction_columns(changes: DataFrame) -> list[Column | str]:
    return [
        col("day").alias("as_of"),
        "operation",
        *map(quoted, content_columns(changes)),
    ]


def _content_hash(changes: DataFrame) -> Column:
    """Hash all content columns. ``xxhash64`` skips nulls, so a null flag precedes each value."""
    dtypes, hash_inputs = dict(changes.dtypes), []
    for name in content_columns(changes):
        text = col(quoted(name)) if dtypes[name] == "string" else to_json(image([name]))
        hash_inputs += [text.isNull(), text]
    return xxhash64(*hash_inputs)
