"""Tests for column expressions against plain Python references. Malformed values are synthetic."""

import hashlib
from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import when

from snapledger.days import parse_day
from snapledger.errors import InvalidDateError
from snapledger.functions import address, delimited, parsing
from snapledger.functions.rows import with_fingerprint
from snapledger.functions.spelling import normalise_spelling
from snapledger.session import override_settings
from tests.support import make_df


def evaluate(spark, expression, values, column_name="text"):
    df = make_df(spark, [(value,) for value in values], f"{column_name} string")
    return dict(df.select(column_name, expression).collect())


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_fingerprint_concatenates_non_null_fields_in_column_name_order(spark):
    df = make_df(
        spark,
        [("é", "1", 7), (None, "1", 8), ("", "1", 9), (None, None, 10)],
        "b string, `a.z` string, line_id int",
    )
    hashes = [
        row.hash_value for row in with_fingerprint(df).orderBy("line_id").collect()
    ]
    assert hashes == [sha256("1||é"), sha256("1"), sha256("1||"), sha256("")]


def test_existing_fingerprint_is_kept_only_when_if_missing_is_set(spark):
    df = make_df(spark, [("a", "stale")], "k string, hash_value string")
    assert with_fingerprint(df, if_missing=True).first().hash_value == "stale"
    assert with_fingerprint(df).first().hash_value == sha256("a")


INVALID_DATES = [
    "2025-1-1",
    "20250101",
    "foo",
    "2025-02-30",
    "2025-01-01\n",
    " 2025-01-01",
    "0000-01-01",
]


@pytest.mark.parametrize("day", [*INVALID_DATES, None, datetime(2025, 1, 1)])
def test_parse_day_rejects_invalid_dates(day):
    with pytest.raises(InvalidDateError):
        parse_day(day)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_parsers_return_null_for_invalid_input(spark, ansi):
    cases = {
        parsing.parse_strict_date: {"2024-02-29": date(2024, 2, 29)}
        | dict.fromkeys(INVALID_DATES),
        parsing.parse_strict_double: {"-1.50": -1.5}
        | dict.fromkeys(["1,5", "NaN", "1e3", "1.", "1\n"]),
        parsing.parse_strict_int: {"007": 7}
        | dict.fromkeys(["", "-1", "1234567890", "٣"]),
        parsing.parse_strict_bool: {"1": True, "0": False}
        | dict.fromkeys(["oui", "1 ", None]),
    }
    with override_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        for parse, expected in cases.items():
            assert evaluate(spark, parse("text"), expected) == expected


def reference_split_line(line):
    """Split a line into fields, or return None if its quoting is invalid."""
    fields, state = [""], "start"
    for char in line:
        if state == "quoted":
            state = "closed" if char == '"' else state
            fields[-1] += "" if char == '"' else char
        elif char == ";":
            fields, state = [*fields, ""], "start"
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + char, "plain"
    return None if state == "quoted" else fields


def test_split_fields_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(chars) for size in range(1, 8) for chars in product(';"\\', repeat=size)
    ]
    fields_expr = when(delimited.is_record("text"), delimited.split_fields("text"))
    assert evaluate(spark, fields_expr, lines) == {
        line: reference_split_line(line) for line in lines
    }


def test_split_fields_handles_very_long_quoted_line(spark):
    line = '"' + 'a"";' * 100_000 + '"' + ";b" * 20_000
    fields_expr = when(delimited.is_record("text"), delimited.split_fields("text"))
    assert evaluate(spark, fields_expr, [line])[line] == [
        'a";' * 100_000,
        *"b" * 20_000,
    ]


def test_parcel_parsing_trims_only_spaces(spark):
    expected = {
        None: [],
        " | ": [],
        " a |b||a": ["a", "b"],
        "a b|\tc|A": ["a b", "\tc", "A"],
    }
    assert evaluate(spark, address.parcels("text"), expected) == expected


def test_placeholder_identifiers_parse_as_null(spark):
    expected = {
        " @a:0-1 @v:2": "0-1",
        " @a:00-00 @v:2": None,
        "@a: @a:1": None,
        "@v:2": None,
    }
    assert (
        evaluate(spark, address.address_identifier(), expected, "uid_adresse")
        == expected
    )


def test_normalise_spelling_keeps_unicode_letters_and_ascii_digits(spark):
    expected = {
        "L'Été  2": "lete2",
        "E\u0301te\u0301": "ete",
        "BŒUF²٣": "bœuf",
        None: None,
    }
    # A Hangul syllable decomposes into two letters.
    expected["\uac00"] = "\u1100\u1161"
    assert evaluate(spark, normalise_spelling("text"), expected) == expected
