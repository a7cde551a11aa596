"""Snapshot dates: argument parsing, month starts and the file-name token."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_ARG_PATTERN = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def parse_date_argument(text: str) -> dt.date:
    """Validate a ``YYYY-MM-DD`` date argument and return it; raise ``ValueError`` otherwise.

    One- or two-digit months and days are accepted, surrounding spaces are not.
    This runs before any data is read, so a bad argument never touches a store.
    """
    if not isinstance(text, str):
        raise ValueError(f"snapshot date must be YYYY-MM-DD text, got {text!r}")
    match = _ARG_PATTERN.fullmatch(text)
    if match is None:
        raise ValueError(f"snapshot date must be YYYY-MM-DD, got {text!r}")
    year, month, day = (int(part) for part in match.groups())
    try:
        return dt.date(year, month, day)
    except ValueError as err:
        raise ValueError(f"snapshot date {text!r} is not a calendar date") from err


def month_starts(start: dt.date, end: dt.date) -> list[dt.date]:
    """First-of-month dates from the month of ``start`` through ``end``; empty if none."""
    current = start.replace(day=1)
    out = []
    while current <= end:
        out.append(current)
        current = (current.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def date_token(day: Column) -> Column:
    """``YYYY_MM_DD`` token naming a snapshot."""
    return F.date_format(day, "yyyy_MM_dd")


def month_floor(day: Column) -> Column:
    """The 1st of the date's month."""
    return F.trunc(day, "month")


def month_start_sequence(first: Column, last: Column) -> Column:
    """Array of month starts from ``first`` (already a month start) through ``last``.

    Empty instead of an error when ``first`` is after ``last``.
    """
    return F.when(
        first <= last,
        F.sequence(first, last, F.expr("INTERVAL 1 MONTH")),
    ).otherwise(F.array().cast("array<date>"))


def months_between_starts(first: Column, last: Column) -> Column:
    """Number of month starts from ``first`` through ``last`` (0 when ``first`` > ``last``)."""
    span = (F.year(last) * 12 + F.month(last)) - (F.year(first) * 12 + F.month(first)) + 1
    return F.when(first <= last, span).otherwise(F.lit(0)).cast("int")
