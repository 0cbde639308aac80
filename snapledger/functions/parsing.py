"""Strict parsers for string columns. Invalid values become null, with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from snapledger.days import DAY_PATTERN

DECIMAL_PATTERN = "-?[0-9]+([.][0-9]+)?"


def matches_fully(name: str, pattern: str) -> Column:
    """Check whether the whole string matches. Unlike ``$``, a trailing newline is not ignored."""
    return col(name).rlike(rf"\A(?:{pattern})\z")


def parse_strict_date(name: str) -> Column:
    """Parse a valid calendar date in the exact format yyyy-MM-dd."""
    return when(matches_fully(name, DAY_PATTERN), col(name).try_cast("date"))


def parse_strict_double(name: str) -> Column:
    """Parse a plain decimal number, rejecting exponents, decimal commas, padding and NaN."""
    return when(matches_fully(name, DECIMAL_PATTERN), col(name).try_cast("double"))


def parse_strict_int(name: str) -> Column:
    """Parse an integer of one to nine ASCII digits."""
    return when(matches_fully(name, "[0-9]{1,9}"), col(name).try_cast("int"))


def parse_strict_bool(name: str) -> Column:
    """Parse ``1`` as true and ``0`` as false."""
    return when(col(name).isin("0", "1"), col(name) == "1")
