"""Detect bulk edits in the change log and infer their causes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    stack,
    struct,
    substring_index,
    unix_date,
    upper,
    when,
    xxhash64,
)

from snapledger.analytics.identity import rekeyings
from snapledger.functions.address import departement, street
from snapledger.functions.rows import is_live
from snapledger.operators.sequence import pair_consecutive_changes
from snapledger.operators.totals import first_day, last_day
from snapledger.schema import DELETE, INSERT, KEY, KEYS, POSITION_FIELDS, UPDATE
from snapledger.sources.workspace import checkpoint_to_scratch

# A delete counts as a source outage, not a removal, if the key reappears within this many days.
OUTAGE_DAYS = 30
# Same-day bursts with one cause in at least this many communes may be a single widespread event.
WIDESPREAD_COMMUNE_THRESHOLD = 3

_REKEYING_CAUSES = {
    "commune": "merger",
    "street": "street_recoding",
    "number": "renumbering",
}
# These may be intentional in one commune, but indicate a source error across many on the same day.
_WIDESPREAD_CAUSES = {"respelling": "faulty_release", "outage": "truncated_file"}


def _get_update_cause_columns() -> dict[str, list[Column | str]]:
    """Map each update cause to the columns whose change indicates it, in priority order."""
    return {
        "merger": ["commune_insee", "commune_deleguee_insee"],
        "street_renaming": [upper("voie_nom")],
        "respelling": ["voie_nom"],
        "commune_renaming": ["commune_nom", "commune_deleguee_nom"],
        "renumbering": ["numero", "suffixe"],
        "new_supplier": ["source"],
        "certification": ["certification_commune"],
        "resurvey": list(POSITION_FIELDS),
        "parcel_revision": ["cad_parcelles"],
        "locality_revision": ["lieudit_complement_nom"],
        "identifier_reissue": ["uid_adresse"],
        "date_refresh": ["date_der_maj"],
    }


def _remap_values(value: Column, mapping: dict[str, str]) -> Column:
    return coalesce(*(when(value == old, new) for old, new in mapping.items()), value)


def count_changes_by_cause(changes: DataFrame) -> DataFrame:
    """Count ``changes`` per key, day, commune and inferred ``cause``.

    Updates are classified by the fields they changed; each field group is hashed before the
    shuffle. Inserts and deletes are classified by whether the address was rekeyed that day or
    restored within ``OUTAGE_DAYS``.
    """
    causes = _get_update_cause_columns()
    hashed = changes.withColumns(
        {name: xxhash64(*columns) for name, columns in causes.items()}
    )
    update_cases = (
        when(col("current")[name] != col("previous")[name], name) for name in causes
    )
    operation = col("operation")
    was_live = is_live("previous.operation")
    base_cause = (
        when(col("day") == first_day(changes), "first_load")
        .when(operation == DELETE, "removal")
        .when(was_live, coalesce(*update_cases, lit("repeated_content")))
        .when(datediff("day", "previous.day") <= OUTAGE_DAYS, "restoration")
        .otherwise("new_addresses")
    )
    daily_counts = (
        pair_consecutive_changes(hashed, KEYS, ["commune_insee", *causes])
        .withColumn("cause", base_cause)
        .groupBy(KEY, "day", "operation", "cause")
        .agg(
            count("*").alias("changes"),
            F.max("current.commune_insee").alias("commune_insee"),
        )
    )

    stacked_keys = stack(lit(2), lit(DELETE), "old_key", lit(INSERT), "new_key")
    rekey_events = (
        rekeyings(changes)
        .select("day", "kind", "new_key", stacked_keys.alias("operation", KEY))
        .groupBy(KEY, "day", "operation")
        .agg(F.min(struct("kind", "new_key")).alias("move"))
    )
    outage_window = (
        Window.partitionBy(KEY).orderBy(unix_date("day")).rangeBetween(1, OUTAGE_DAYS)
    )
    cause = coalesce(
        _remap_values(col("move.kind"), _REKEYING_CAUSES),
        when((operation == DELETE) & col("returns"), "outage"),
        "cause",
    )
    # Attribute a rekeying's delete and insert to the destination commune so a merger is one edit.
    commune = coalesce(substring_index("move.new_key", "_", 1), "commune_insee")
    return (
        daily_counts.withColumn(
            "returns", bool_or(operation.isin(INSERT, UPDATE)).over(outage_window)
        )
        .join(rekey_events, [KEY, "day", "operation"], "left")
        .select(
            KEY, "day", commune.alias("commune_insee"), cause.alias("cause"), "changes"
        )
    )


def bulk_edits(changes: DataFrame, least: int = 5, factor: int = 10) -> DataFrame:
    """Return one row per bulk edit with its ``day``, ``cause``, ``scope``, ``area`` and size.

    A commune has a burst when one cause affects ``least`` or more of its addresses in a day and
    reaches ``factor`` times its average on other days. If a cause bursts in unusually many communes
    at once, all of that day's changes with that cause form one edit. Routine changes are excluded.
    """
    other_days = greatest(datediff(last_day(changes), first_day(changes)), lit(1))

    def is_spike(daily_count: Column, total_count: Column) -> Column:
        return daily_count * col("other_days") >= factor * (total_count - daily_count)

    addresses = col("addresses")
    commune_total = F.sum("addresses").over(
        Window.partitionBy("cause", "commune_insee")
    )
    commune_counts = (
        count_changes_by_cause(changes)
        .groupBy("day", "cause", "commune_insee")
        .agg(
            F.sum("changes").alias("changes"),
            count("*").alias("addresses"),
            _single_value_or_null(street()).alias("street"),
        )
        .withColumn("other_days", other_days)
        .withColumn("burst", (addresses >= least) & is_spike(addresses, commune_total))
    )
    commune_counts = checkpoint_to_scratch(commune_counts)

    bursts = col("bursts")
    total_bursts = F.sum(bursts).over(Window.partitionBy("cause"))
    is_widespread = (bursts >= WIDESPREAD_COMMUNE_THRESHOLD) & is_spike(
        bursts, total_bursts
    )
    commune_key = when(~col("wide"), col("commune_insee")).alias("commune")
    burst_counts = commune_counts.groupBy("day", "cause", "other_days").agg(
        count_if("burst").alias("bursts")
    )
    edits = (
        commune_counts.join(
            burst_counts.select("day", "cause", is_widespread.alias("wide")),
            ["day", "cause"],
        )
        .filter(col("wide") | col("burst"))
        .groupBy("day", "cause", "wide", commune_key)
        .agg(
            when(count("*") == 1, F.max("street")).alias("street"),
            _single_value_or_null(departement()).alias("departement"),
            count("commune_insee").alias("communes"),
            F.sum("addresses").alias("keys"),
            F.sum("changes").alias("changes"),
        )
    )
    scope = (
        when(col("street").isNotNull(), "street")
        .when(~col("wide"), "commune")
        .when(col("departement").isNotNull(), "departement")
        .otherwise("national")
    )
    cause = when(
        col("wide"), _remap_values(col("cause"), _WIDESPREAD_CAUSES)
    ).otherwise(col("cause"))
    return edits.select(
        "day",
        cause.alias("cause"),
        scope.alias("scope"),
        coalesce("street", "commune", "departement").alias("area"),
        "communes",
        "keys",
        "changes",
    )


def _single_value_or_null(value: Column) -> Column:
    return when(F.min(value) == F.max(value), F.min(value))
