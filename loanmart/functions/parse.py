"""Column expressions that turn the extract's delivered text into typed values.

Every parser returns NULL for text it cannot read instead of raising, so the
results are the same whether or not the session runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO calendar day written exactly as year-month-day with zero padding.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

# A date argument as a person types it: four-digit year, one- or two-digit
# month and day, nothing around it.
LOOSE_DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"


def iso_date(text: Column) -> Column:
    """Strict ISO ``YYYY-MM-DD`` text to a date; any other text (or an impossible day) is NULL.

    ``try_cast`` alone would also accept ``2023-1-1``, `` 2023-01-01`` and
    ``2023-01-01T00:00``; the pattern rules those out first.
    """
    return F.when(text.rlike(ISO_DAY_PATTERN), text.try_cast("date"))


def loose_date(text: Column) -> Column:
    """``YYYY-M-D`` text (one- or two-digit month and day) to a date, else NULL."""
    return F.when(text.rlike(LOOSE_DAY_PATTERN), text.try_cast("date"))


# A decimal number with an optional sign and exponent. A cast alone would also read
# '10d', '0x1p3' and 'Infinity' as numbers.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def whole_number(text: Column) -> Column:
    """Numeric text to a 32-bit integer truncated toward zero: '6.0' -> 6, '10.7' -> 10.

    Text that is not a number in the integer range is NULL.
    """
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double").try_cast("int"))


def amount(text: Column) -> Column:
    """Amount text to a 32-bit float, other text to NULL; surrounding spaces are ignored and 'NaN' stays NaN."""
    return F.when(text.rlike(NUMBER_PATTERN) | is_nan_text(text), text.try_cast("float"))


def is_nan_text(text: Column) -> Column:
    """True when the text spells NaN in any letter case (after trimming)."""
    return F.lower(F.trim(text)) == F.lit("nan")
