"""Column expressions derived from address fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    split_part,
    sqrt,
    substring,
    substring_index,
    trim,
    when,
)

from snapledger.schema import KEY


def departement(commune_col: str = "commune_insee", length: int = 2) -> Column:
    """Return the commune code's department prefix. At length 2, overseas codes all give ``97``."""
    return substring(commune_col, 1, length).alias("departement")


def street(key_col: str = KEY) -> Column:
    """Extract the commune and street prefix from a ``commune_street_number[_suffix]`` key."""
    return substring_index(key_col, "_", 2)


def key_part(key_col: str, position: int) -> Column:
    """Return the key part at a 1-based position, or an empty string if out of range."""
    return split_part(key_col, lit("_"), lit(position))


def extract_tagged_uid(tag: str) -> Column:
    """Extract the UID after ``@a:`` (address), ``@v:`` (street) or ``@c:`` (commune), or null."""
    return nullif(regexp_extract("uid_adresse", f"@{tag}:([^ ]*)", 1), lit(""))


def address_identifier() -> Column:
    """Return the address UID, or null for the all-zero placeholder that many addresses share."""
    uid = extract_tagged_uid("a")
    return when(uid.rlike("[^0-]"), uid)


def parcels(name: str = "cad_parcelles") -> Column:
    """Split a parcel list into distinct, trimmed, non-empty entries. Null gives an empty array."""
    trimmed = regexp_replace(trim(coalesce(name, lit(""))), r" *+\| *+", "|")
    return array_distinct(array_remove(split(trimmed, r"\|"), ""))


def euclidean_distance_metres(x1: Column, y1: Column, x2: Column, y2: Column) -> Column:
    """Compute the Euclidean distance between two points in planar coordinates."""
    dx, dy = x2 - x1, y2 - y1
    return sqrt(dx * dx + dy * dy)
