"""Which payment settled which installment of a loan."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.parse import NUMBER_PATTERN, whole_number


def loan_terms(extract: DataFrame) -> DataFrame:
    """Each loan's greatest tenure and greatest amount in whole cents, from the delivered text."""
    amount = F.when(F.col("loan_amt").rlike(NUMBER_PATTERN), F.trim("loan_amt").try_cast("decimal(24,4)"))
    return extract.groupBy("loan_id").agg(
        F.max(whole_number(F.col("tenure"))).cast("long").alias("installments"),
        F.floor(F.max(amount) * 100).cast("long").alias("debt"),
    )


def allocate_payments(payments: DataFrame, terms: DataFrame) -> DataFrame:
    """One row for each payment and installment it touches, with the cents settled or, if negative, reopened.

    A loan's debt is a line of cents cut into equal installments, and the running sum of its
    payments is a point on it. A payment moves the point over a stretch of the line; its
    overlap with each installment is what it settled there, and a returned payment moves back over
    what it reopens. Cents outside the debt, and payments of loans whose terms aren't known, count
    as installment 0. Payments delivered twice count once.

    The installments that a stretch touches are computed from its ends, so a payment yields as
    many rows as it has parts, and the only order needed is that of one loan's payments.
    """
    line = Window.partitionBy("loan_id").orderBy("paid_on", "payment_id")
    paid = payments.dropDuplicates(["payment_id"]).withColumn("after", F.sum("amount_cents").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    known = (F.col("installments") > 0) & (F.col("debt") > 0)
    moved = paid.join(terms, "loan_id", "left").withColumns({
        "debt": F.when(known, F.col("debt")).otherwise(0),
        "before": F.col("after") - F.col("amount_cents"),
    })
    inside = lambda end: F.least(F.greatest(end, F.lit(0)), F.col("debt"))
    moved = moved.withColumns({"low": inside(F.least("before", "after")), "high": inside(F.greatest("before", "after"))})
    sign = F.when(F.col("amount_cents") < 0, -1).otherwise(1)

    # The installment of a cent, counted from 1, is the first to end beyond it.
    parts = moved.where("high > low").withColumn(
        "installment",
        F.explode(F.expr("sequence((low + 1) * installments div debt + if((low + 1) * installments % debt > 0, 1, 0),"
                         " high * installments div debt + if(high * installments % debt > 0, 1, 0))")),
    )
    start, end = F.expr("debt * (installment - 1) div installments"), F.expr("debt * installment div installments")
    settled = sign * (F.least("high", end) - F.greatest("low", start))
    outside = F.col("amount_cents") - sign * (F.col("high") - F.col("low"))
    return (
        parts.select("loan_id", "payment_id", F.col("installment").cast("int").alias("installment"), settled.alias("cents"))
        .union(moved.select("loan_id", "payment_id", F.lit(0), outside))
        .where("cents <> 0")
    )
