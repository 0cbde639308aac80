"""Analyse updates to address fields, street names, positions and parcels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    length,
    lit,
    nanvl,
    stack,
    trunc,
    year,
)

from snapledger.functions.address import euclidean_distance_metres, parcels, street
from snapledger.functions.parsing import parse_strict_double
from snapledger.functions.rows import differing_fields, fingerprint, image
from snapledger.functions.spelling import normalise_spelling
from snapledger.operators.sequence import get_update_pairs
from snapledger.operators.series import compute_daily_transitions, compute_daily_updates
from snapledger.schema import ADDRESS_FIELDS, KEY, KEYS


def _explode_changed_fields(pairs: DataFrame, old: str, new: str) -> DataFrame:
    """Return one row per field that differs between the struct columns ``old`` and ``new``."""
    stack_args = [
        arg for c in ADDRESS_FIELDS for arg in (lit(c), f"{old}.{c}", f"{new}.{c}")
    ]
    fields = stack(lit(len(ADDRESS_FIELDS)), *stack_args).alias(
        "field", "old_value", "new_value"
    )
    is_changed = ~col("old_value").eqNullSafe(col("new_value"))
    return pairs.select("day", KEY, fields).filter(is_changed)


def field_edits(files: DataFrame) -> DataFrame:
    """Return the old and new value of each field that changed between consecutive daily files."""
    return _explode_changed_fields(
        compute_daily_updates(files, KEYS, ADDRESS_FIELDS), "before", "after"
    )


def find_fingerprint_collisions(files: DataFrame) -> DataFrame:
    """Find updates that are never logged because their old and new fingerprints collide."""
    return (
        compute_daily_updates(files, KEYS, ADDRESS_FIELDS)
        .withColumn("hash_value", fingerprint(ADDRESS_FIELDS, "after"))
        .filter(col("hash_value") == fingerprint(ADDRESS_FIELDS, "before"))
        .select(
            "day",
            KEY,
            "hash_value",
            array_join(differing_fields(ADDRESS_FIELDS, "before", "after"), ",").alias(
                "changed_fields"
            ),
        )
    )


def diff_parcel_links(files: DataFrame) -> DataFrame:
    """Return the parcels ``added`` or ``removed`` per address between consecutive daily files."""
    old, new = col("old"), col("new")
    diffs = (
        lit("added"),
        array_except(new, old),
        lit("removed"),
        array_except(old, new),
    )
    return (
        compute_daily_transitions(files, KEYS, ["cad_parcelles"], first_load=False)
        .withColumn("old", parcels("before.cad_parcelles"))
        .withColumn("new", parcels("after.cad_parcelles"))
        .select("day", KEY, stack(lit(2), *diffs).alias("link", "parcels"))
        .select("day", KEY, explode("parcels").alias("parcel"), "link")
    )


def count_monthly_field_edits(changes: DataFrame) -> DataFrame:
    """Count the updates that filled, cleared or altered each field, by month."""
    old, new = col("old_value"), col("new_value")
    edits = _explode_changed_fields(
        get_update_pairs(changes, KEYS, ADDRESS_FIELDS), "previous", "current"
    )
    return edits.groupBy(trunc("day", "month").alias("month"), "field").agg(
        count_if(old.isNull()).alias("filled"),
        count_if(new.isNull()).alias("cleared"),
        count_if(old != new).alias("altered"),
    )


def count_undated_edits(changes: DataFrame) -> DataFrame:
    """Count content updates, and those with an unchanged last-modified date, by year and source.

    Consumers that load incrementally on ``date_der_maj`` miss these ``silent`` updates.
    """
    content_fields = [name for name in ADDRESS_FIELDS if name != "date_der_maj"]
    same_date = col("previous.date_der_maj").eqNullSafe(col("current.date_der_maj"))
    return (
        get_update_pairs(changes, KEYS, ADDRESS_FIELDS)
        .filter(image(content_fields, "previous") != image(content_fields, "current"))
        .groupBy(year("day").alias("year"), "current.source")
        .agg(count("*").alias("updates"), count_if(same_date).alias("silent"))
        .withColumn("silent_share", col("silent") / col("updates"))
    )


def find_street_renames(changes: DataFrame) -> DataFrame:
    """Group updates into street renames. ``respelling`` is true if the normalised names match."""
    old_name = col("previous.voie_nom")
    new_name = col("current.voie_nom")
    with_street = changes.filter(length(street()) < length(KEY))
    return (
        get_update_pairs(with_street, KEYS, ["voie_nom"])
        .filter(old_name != new_name)
        .groupBy(
            "day",
            street().alias("street"),
            old_name.alias("old_name"),
            new_name.alias("new_name"),
        )
        .agg(count_distinct(KEY).alias("addresses"))
        .withColumn(
            "respelling",
            normalise_spelling("old_name") == normalise_spelling("new_name"),
        )
    )


def long_moves(changes: DataFrame, beyond_metres: float = 100.0) -> DataFrame:
    """Find updates that moved an address more than ``beyond_metres``, too far for a resurvey."""
    coords = (
        parse_strict_double(f"{side}.{axis}")
        for side in ("previous", "current")
        for axis in "xy"
    )
    return (
        get_update_pairs(changes, KEYS, ["x", "y"])
        .select(
            "change_id",
            "day",
            KEY,
            col("previous.day").alias("previous_day"),
            euclidean_distance_metres(*coords).alias("metres"),
        )
        .filter(nanvl("metres", lit(0.0)) > beyond_metres)
    )
