"""Delinquency measures of one loan snapshot, computed from that row alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date reaches back 5.8 million years; more missed months than that have no first date.
MAX_MISSED_MONTHS = 70_000_000

# Days-past-due buckets used by the ageing and roll-rate reports, in order.
DPD_BUCKETS = ["current", "1-29", "30-59", "60-89", "90+", "unknown"]


def installments_missed(overdue_amt: Column, due_amt: Column) -> Column:
    """Arrears divided by the installment, rounded up; NULL when the installment is 0 or NULL.

    The float amounts are divided in double precision, so 300.60 / 100.20
    stored as float32 gives 4, as the source system's own figures do.
    """
    return F.ceil(F.try_divide(overdue_amt, due_amt)).try_cast("int")


def first_missed_date(snapshot_date: Column, missed: Column) -> Column:
    """Step back one calendar month per missed installment (day clamped to month end)."""
    return F.when(
        (missed > 0) & (missed <= MAX_MISSED_MONTHS),
        F.add_months(snapshot_date, -missed),
    )


def days_past_due(overdue_amt: Column, snapshot_date: Column, first_missed: Column) -> Column:
    """Days from the first missed date to the snapshot while in arrears, else 0.

    NULL when the row is in arrears but no first missed date exists (a zero,
    NULL or negative installment).
    """
    return (
        F.when(overdue_amt > 0, F.datediff(snapshot_date, first_missed))
        .otherwise(F.lit(0))
        .cast("int")
    )


def dpd_bucket(dpd: Column) -> Column:
    """Ageing bucket of a days-past-due value; 'unknown' when it is NULL."""
    return (
        F.when(dpd.isNull(), "unknown")
        .when(dpd <= 0, "current")
        .when(dpd < 30, "1-29")
        .when(dpd < 60, "30-59")
        .when(dpd < 90, "60-89")
        .otherwise("90+")
    )
