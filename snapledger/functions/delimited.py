"""Validate, parse and format raw lines in the CSV dialect of the address files.

The delimiter is ``;``. A field enclosed in double quotes may contain ``;`` and doubled quotes;
any other quote makes the line malformed. Backslash is not an escape character. Spark's ``from_csv``
silently repairs invalid quoting and does not report the field count, so it cannot validate a line.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    nullif,
    regexp_extract_all,
    replace,
    split,
    transform,
    trim,
    when,
)

from snapledger.functions.parsing import matches_fully
from snapledger.functions.rows import quoted

SEPARATOR = ";"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"|[^";]*+)'


def is_blank(line_col: str) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return trim(line_col) == ""


def is_misquoted(line_col: str) -> Column:
    """Check whether the line violates the dialect's quoting rules."""
    return col(line_col).contains('"') & ~matches_fully(
        line_col, f"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"
    )


def is_record(line_col: str) -> Column:
    """Check whether the line can be split into fields."""
    return ~is_blank(line_col) & ~is_misquoted(line_col)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def split_fields(line_col: str) -> Column:
    """Split a record into unquoted fields, preserving trailing empty fields."""
    text = col(line_col)
    raw_fields = regexp_extract_all(
        concat(text, lit(SEPARATOR)), lit(f"({_FIELD_PATTERN});"), 1
    )
    return when(text.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(text, SEPARATOR)
    )


def field_at(fields: str, index: Column | int) -> Column:
    """Return the field at a 0-based index, or null if it is empty or out of range."""
    return nullif(get(fields, index), lit(""))


def join_fields(fields: Iterable[str]) -> Column:
    """Join the fields into a CSV line, quoting only where needed. Nulls become empty fields."""

    def format_field(name: str) -> Column:
        text = coalesce(quoted(name), lit(""))
        escaped = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        return when(text.rlike(r'[;"\r\n]'), escaped).otherwise(text)

    return concat_ws(SEPARATOR, *map(format_field, fields))
