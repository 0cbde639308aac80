"""Record linkage between deleted keys and their replacements, based only on content."""

from __future__ import annotations

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    desc,
    least,
    lit,
    log1p,
    lower,
    nullif,
    posexplode,
    sort_array,
    translate,
    when,
    xxhash64,
)

from snapledger.functions.address import (
    address_identifier,
    key_part,
    euclidean_distance_metres,
    parcels,
)
from snapledger.functions.parsing import parse_strict_double
from snapledger.models.learning import (
    PROBABILITY_DIGITS,
    feature_array,
    fit_probability_model,
)
from snapledger.operators.dedup import first_per_group
from snapledger.operators.proximity import join_nearby
from snapledger.operators.skew import two_sided_salted_join, salted_join
from snapledger.schema import DELETE, INSERT, KEY
from snapledger.sources.workspace import checkpoint_to_scratch

SEARCH_RADIUS_METRES = 75.0
MIN_PROBABILITY = 0.2

_COMPARED_FIELDS = (
    "commune_insee",
    "voie_nom",
    "lieudit_complement_nom",
    "numero",
    "suffixe",
    "position",
    "source",
    "parcels",
)
_KEY_PARTS = ("key_commune", "key_street", "key_number")

# Addresses that match on all columns of any blocking key are candidates, regardless of distance.
_BLOCKING_KEYS = (
    ("parcels",),
    ("key_street", "number"),
    ("street_name", "number"),
    ("commune_insee", "number"),
    ("commune_insee", "key_street"),
    ("point", "number"),
    ("point", "parcels", "position"),
)


def match_replacements(
    changes: DataFrame, start_date: date, radius_metres: float = SEARCH_RADIUS_METRES
) -> DataFrame:
    """Match each key deleted on or after ``start_date`` to a same-day insert of the same address.

    ``new_key`` is null if no match is found. Candidates are within ``radius_metres`` of each other
    or share a blocking key, such as street or parcels (including having no parcels). All candidate
    pairs are scored, with no cap. Identifiers are used only to label earlier pairs for training,
    not to generate or score candidates.

    Pairs are aggregated or scored in the task that generates them. Only addresses, counts and
    likely matches are shuffled or stored.
    """
    addresses = checkpoint_to_scratch(_get_deletes_and_inserts(changes))
    spatial_blocks = checkpoint_to_scratch(_block_by_location(addresses, radius_metres))
    block_members = _block_by_attributes(
        addresses.select(*_comparison_columns())
    ).unionByName(
        spatial_blocks.select(
            *_comparison_columns(), lit(len(_BLOCKING_KEYS)).alias("trait"), "block"
        )
    )
    labelled = block_members.filter(
        (col("day") < start_date) & col("identifier").isNotNull()
    )
    examples = checkpoint_to_scratch(
        _aggregate_training_examples(_build_candidate_pairs(labelled), radius_metres)
    )
    probability = fit_probability_model(
        examples, "same_address", copies="count", rounded=False
    )
    # Rounding is more expensive than scoring, so only round pairs that can reach the threshold.
    scored = checkpoint_to_scratch(
        _build_candidate_pairs(block_members.filter(col("day") >= start_date))
        .select(
            "day",
            "old_key",
            "new_key",
            feature_array(_similarity_features(radius_metres)),
        )
        .select("day", "old_key", "new_key", probability.alias("probability"))
        .filter(col("probability") >= MIN_PROBABILITY - 10**-PROBABILITY_DIGITS)
    ).withColumn("probability", F.round("probability", PROBABILITY_DIGITS))

    # Enforce one-to-one matches: keep the best pair per old key, then the best of those per new key.
    likely_matches = scored.filter(col("probability") >= MIN_PROBABILITY)
    best_per_old_key = first_per_group(
        likely_matches, ["day", "old_key"], [desc("probability"), "new_key"]
    )
    matches = first_per_group(
        best_per_old_key, ["day", "new_key"], [desc("probability"), "old_key"]
    )
    deletes = addresses.filter(
        (col("operation") == DELETE) & (col("day") >= start_date)
    )
    old_keys = deletes.select("day", col(KEY).alias("old_key"))
    return old_keys.join(matches.drop("probability"), ["day", "old_key"], "left")


def _get_deletes_and_inserts(changes: DataFrame) -> DataFrame:
    """Return the latest delete and insert per key and day, for days that have deletes.

    Coordinates of (0, 0) are treated as missing.
    """
    days_with_deletes = (
        changes.filter(col("operation") == DELETE).select("day").distinct()
    )
    has_location = (col("x") != 0) | (col("y") != 0)
    normalised = (
        changes.filter(col(KEY).isNotNull() & col("operation").isin(DELETE, INSERT))
        # Safe to broadcast: there is at most one row per day.
        .join(broadcast(days_with_deletes), "day", "left_semi")
        .withColumns({axis: translate(axis, ",", ".") for axis in "xy"})
        .withColumns({axis: parse_strict_double(axis) for axis in "xy"})
        .withColumns({axis: when(has_location, col(axis)) for axis in "xy"})
        .withColumn("parcels", nullif(array_join(sort_array(parcels()), "|"), lit("")))
        .withColumn("identifier", address_identifier())
    )
    group_cols = ["day", "operation", KEY]
    value_cols = [
        "change_id",
        "identifier",
        "x",
        "y",
        "commune_deleguee_insee",
        *_COMPARED_FIELDS,
    ]
    return first_per_group(normalised, group_cols, [desc("change_id")]).select(
        *group_cols, *value_cols
    )


def _block_by_location(addresses: DataFrame, radius_metres: float) -> DataFrame:
    """Build a ``block`` per day and insert location, containing its inserts and nearby deletes."""
    geocoded = addresses.dropna(subset=["x", "y"])
    location_cols = ["day", "x", "y"]
    deletes, inserts = (
        geocoded.filter(col("operation") == op) for op in (DELETE, INSERT)
    )
    points = (df.select(*location_cols).distinct() for df in (deletes, inserts))
    nearby_blocks = join_nearby(*points, radius_metres, alike=["day"]).select(
        "a.*", xxhash64("b.day", "b.x", "b.y").alias("block")
    )
    return salted_join(deletes, nearby_blocks, location_cols).unionByName(
        inserts.withColumn("block", xxhash64(*location_cols))
    )


def _comparison_columns() -> list[Column | str]:
    """Return the address columns to compare. Strings are hashed, as only equality is tested."""
    string_cols = {name: col(name) for name in _COMPARED_FIELDS}
    string_cols |= {name: key_part(KEY, i) for i, name in enumerate(_KEY_PARTS, 1)}
    string_cols |= {
        "number": concat_ws(" ", "numero", lower("suffixe")),
        "point": concat_ws(" ", "x", "y"),
        "street_name": lower("voie_nom"),
    }
    # Unlike the other hashed columns, these preserve nulls so that missing values never match.
    nullable_cols = ("identifier", "commune_deleguee_insee")
    return [
        "day",
        "operation",
        col(KEY).alias("key"),
        "x",
        "y",
        col("parcels").isNotNull().alias("has_parcels"),
        *(xxhash64(column).alias(name) for name, column in string_cols.items()),
        *(
            when(col(name).isNotNull(), xxhash64(name)).alias(name)
            for name in nullable_cols
        ),
    ]


def _block_by_attributes(addresses: DataFrame) -> DataFrame:
    """Assign each address a ``block`` per day and blocking key, with the key's index in ``trait``."""
    blocks = (
        xxhash64("day", lit(i), *columns) for i, columns in enumerate(_BLOCKING_KEYS)
    )
    return addresses.select("*", posexplode(array(*blocks)).alias("trait", "block"))


def _build_candidate_pairs(block_members: DataFrame) -> DataFrame:
    """Pair each delete (``old_``) with each insert (``new_``) of a different key in the same block.

    A pair that shares several blocks is kept only for its first matching blocking key, which
    deduplicates pairs without a shuffle. Pairs from skewed blocks are distributed across tasks.
    """
    join_keys = ["day", "trait", "block"]
    value_cols = [
        name for name in block_members.columns if name not in (*join_keys, "operation")
    ]
    old, new = (
        block_members.filter(col("operation") == operation).select(
            *join_keys, *(col(name).alias(f"{prefix}_{name}") for name in value_cols)
        )
        for operation, prefix in ((DELETE, "old"), (INSERT, "new"))
    )
    matched_indices = (
        when(reduce(and_, map(_field_matches, columns)), i)
        for i, columns in enumerate(_BLOCKING_KEYS)
    )
    # Force a sort-merge join: Spark's size estimate ignores that each address is in many blocks,
    # so it might otherwise choose a broadcast.
    return (
        two_sided_salted_join(old, new.hint("merge"), join_keys)
        .filter(col("trait") == coalesce(*matched_indices, lit(len(_BLOCKING_KEYS))))
        .filter(~_field_matches("key"))
    )


def _aggregate_training_examples(pairs: DataFrame, radius_metres: float) -> DataFrame:
    """Count the pairs for each distinct combination of ``features`` and ``same_address``."""
    features = {
        f"_{i}": feature
        for i, feature in enumerate(_similarity_features(radius_metres))
    }
    labelled = pairs.withColumns(
        features | {"same_address": _field_matches("identifier")}
    )
    counts = labelled.groupBy(*features, "same_address").count()
    return counts.select(feature_array(map(col, features)), "same_address", "count")


def _field_matches(name: str) -> Column:
    return col(f"old_{name}") == col(f"new_{name}")


def _similarity_features(radius_metres: float) -> list[Column]:
    distance = euclidean_distance_metres(
        *map(col, ("old_x", "old_y", "new_x", "new_y"))
    )
    key_part_matches = list(map(_field_matches, _KEY_PARTS))
    return [
        *map(_field_matches, _COMPARED_FIELDS),
        *key_part_matches,
        sum(is_match.cast("int") for is_match in key_part_matches) >= 2,
        _field_matches("parcels") & col("old_has_parcels"),
        col("old_commune_insee").eqNullSafe(col("new_commune_deleguee_insee")),
        distance.eqNullSafe(0),
        distance.isNull(),
        log1p(least(distance, lit(10 * radius_metres))),
    ]
