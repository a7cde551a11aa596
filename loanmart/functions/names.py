"""Borrowers named in a Customer_ID, which holds several for a joint loan."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def borrower_name(part: Column) -> Column:
    """One part of a Customer_ID without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(part, r"^\s+|\s+$", ""))


def borrower_names(customer_id: Column) -> Column:
    """The distinct borrowers that a Customer_ID names; blank parts name nobody, NULL gives NULL."""
    return F.array_distinct(F.filter(F.transform(F.split(customer_id, ";"), borrower_name), lambda name: name != ""))
