"""Dates as the jobs accept them."""

from __future__ import annotations

import re
from datetime import date, datetime, timedelta

from snapledger.errors import InvalidDateError

DAY_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def parse_day(day: date | str | None) -> date:
    """Return ``day`` as a date, accepting text only in the exact form yyyy-MM-dd.

    Days name the log's partitions. One loosely written name would turn the partition column into
    text, and every comparison of days into a comparison of spelling.
    """
    if isinstance(day, date) and not isinstance(day, datetime):
        return day
    if not isinstance(day, str) or not re.fullmatch(DAY_PATTERN, day):
        raise InvalidDateError(f"{day!r} is not a date of the form yyyy-MM-dd")
    try:
        return date.fromisoformat(day)
    except ValueError as error:
        raise InvalidDateError(f"{day!r} is not a real date") from error


def quarter_ends(first_year: int, last_year: int) -> list[date]:
    """The last day of every quarter of these years, both included."""
    return [
        date(year, month, day)
        for year in range(first_year, last_year + 1)
        for month, day in ((3, 31), (6, 30), (9, 30), (12, 31))
    ]


def month_ends(first: date, last: date) -> list[date]:
    """The last day of every month from that of ``first`` to that of ``last``."""
    numbers = range(12 * first.year + first.month, 12 * last.year + last.month + 1)
    return [
        date(number // 12, number % 12 + 1, 1) - timedelta(days=1) for number in numbers
    ]
