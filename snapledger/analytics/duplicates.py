"""Analyse deduplication by key: dropped rows, spurious updates and missed near duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    col,
    count,
    lag,
    lead,
    lit,
    min_by,
    struct,
    when,
)

from snapledger.functions.parsing import parse_strict_double
from snapledger.functions.rows import image, labels_where
from snapledger.operators.prefilter import prefilter_by_keys
from snapledger.operators.proximity import join_nearby
from snapledger.operators.series import build_file_calendar
from snapledger.operators.skew import transform_by_key
from snapledger.schema import ADDRESS_FIELDS, KEY, KEYS, POSITION_FIELDS
from snapledger.sources.workspace import checkpoint_to_scratch

_VALUE_FIELDS = sorted(set(ADDRESS_FIELDS) - {KEY})


def _filter_duplicate_candidates(files: DataFrame) -> DataFrame:
    """Return a superset of the rows whose key is duplicated in any file, shuffling only keys."""
    duplicate_keys = files.groupBy(KEY, "day").count().filter(col("count") > 1)
    return prefilter_by_keys(files, KEYS, duplicate_keys)


def classify_duplicate_keys(files: DataFrame) -> DataFrame:
    """Classify each file's duplicate keys as identical, differing in position, or conflicting."""

    def profile_keys(df: DataFrame) -> DataFrame:
        # A field varies if its min and max differ, or if it is null in only some of the rows.
        field_varies = {
            name: (F.min(name) != F.max(name)) | count(name).between(1, count("*") - 1)
            for name in _VALUE_FIELDS
        }
        variants = df.groupBy(*df.columns).count()
        return variants.groupBy("day", KEY).agg(
            F.sum("count").alias("copies"),
            count("*").alias("variants"),
            labels_where(field_varies).alias("varying"),
        )

    def profile_duplicate_keys(df: DataFrame) -> DataFrame:
        counted = df.withColumn(
            "copies", count("*").over(Window.partitionBy(KEY, "day"))
        )
        return profile_keys(counted.filter(col("copies") > 1).drop("copies"))

    candidates = _filter_duplicate_candidates(files).select("day", *ADDRESS_FIELDS)
    non_position_diffs = array_except("varying", lit(list(POSITION_FIELDS)))
    kind = (
        when(col("variants") == 1, "identical")
        .when(array_size(non_position_diffs) == 0, "position_only")
        .otherwise("conflict")
    )
    return (
        transform_by_key(
            candidates, KEYS, profile_duplicate_keys, hot_steps=profile_keys
        )
        .filter(col("copies") > 1)
        .withColumns({"varying_fields": array_join("varying", ","), "kind": kind})
        .drop("varying")
    )


def find_spurious_updates(files: DataFrame) -> DataFrame:
    """Find updates caused only by a different row of a duplicate key coming first in the file.

    The previously retained row is still present. ``same_rows`` is true if only the order of the
    distinct rows changed. Each distinct row is tracked across files to avoid collecting a key's
    rows into an array.
    """
    calendar = build_file_calendar(files)
    content_window = Window.partitionBy(KEY, "content").orderBy("day")
    key_window = Window.partitionBy(KEY).orderBy("day")

    def compare_days(df: DataFrame) -> DataFrame:
        in_next_file = lead("day").over(content_window) == col("next_day")
        summary = struct(
            F.min("line_id").alias("kept_line"),
            min_by("next_line", "line_id").alias("kept_next_line"),
            count("*").alias("variants"),
            count("next_line").alias("staying"),
        )
        return (
            df.groupBy(KEY, "content", "day")
            .agg(F.min("line_id").alias("line_id"))
            .join(calendar, "day")
            .withColumn(
                "next_line", when(in_next_file, lead("line_id").over(content_window))
            )
            .groupBy(KEY, "day")
            .agg(summary.alias("new"))
            .withColumn("old", lag("new").over(key_window))
        )

    content = image(_VALUE_FIELDS).alias("content")
    candidates = _filter_duplicate_candidates(files).select(
        KEY, "day", "line_id", content
    )
    n_shared = col("old.staying")
    return (
        transform_by_key(candidates, KEYS, compare_days)
        .filter(col("old.kept_next_line") != col("new.kept_line"))
        .select(
            "day",
            KEY,
            col("old.kept_line").alias("old_line_id"),
            col("new.kept_line").alias("new_line_id"),
            (
                (n_shared == col("old.variants")) & (n_shared == col("new.variants"))
            ).alias("same_rows"),
        )
    )


def near_duplicates(snapshot: DataFrame, radius_metres: float = 10.0) -> DataFrame:
    """Find pairs of keys within ``radius_metres`` that share a house number and suffix.

    The point (0, 0) is a sentinel for an unknown position and is excluded.
    """
    points = checkpoint_to_scratch(
        snapshot.withColumns({axis: parse_strict_double(axis) for axis in ("x", "y")})
        .select(KEY, "voie_nom", "numero", "suffixe", "x", "y")
        .dropna(subset=[KEY, "numero", "x", "y"])
        .filter((col("x") != 0) | (col("y") != 0))
    )
    key_a, key_b = col("a")[KEY], col("b")[KEY]
    return (
        join_nearby(points, points, radius_metres, alike=["numero", "suffixe"])
        .filter(key_a < key_b)
        .select(
            key_a.alias("key_a"),
            key_b.alias("key_b"),
            "metres",
            col("a.voie_nom").eqNullSafe(col("b.voie_nom")).alias("same_street"),
        )
    )
