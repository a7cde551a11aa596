"""Days past due from payments, worked out by hand on made-up loans."""

import datetime as dt

from pyspark.sql import functions as F

from loanmart.operators.histories import dpd_from_payments


def test_dpd_from_payments(spark):
    day, start = dt.date, dt.date(2023, 1, 31)
    # Three installments of 33.33...; due on 31 January, 28 February and 31 March.
    loans = [("a", day(2023, 4, 1)), ("a", day(2023, 3, 1)), ("a", day(2023, 3, 1)), ("b", day(2023, 3, 1)), ("c", day(2023, 1, 1))]
    silver = spark.createDataFrame(
        [(i, d, 7, start, 3, "100") for i, d in loans] + [("d", day(2023, 3, 1), None, None, 3, "100"), ("e", day(2023, 3, 1), 0, start, 3, "n/a")],
        "loan_id string, snapshot_date date, dpd int, loan_start_date date, tenure int, loan_amt_text string",
    )
    payments = spark.createDataFrame(
        [(1, "a", day(2023, 2, 1), 3334), (1, "a", day(2023, 2, 1), 3334), (2, "a", day(2023, 3, 1), 6666),
         (3, "a", day(2023, 3, 20), -6666), (4, "z", day(2023, 3, 1), 5)],
        "payment_id long, loan_id string, paid_on date, amount_cents long",
    )
    found = sorted((r.loan_id, r.snapshot_date, r.dpd, r.paid_dpd) for r in dpd_from_payments(silver, payments).where("loan_id < 'd'").collect())
    assert found == [
        ("a", day(2023, 3, 1), 7, 0), ("a", day(2023, 3, 1), 7, 0), ("a", day(2023, 4, 1), 7, 32), ("b", day(2023, 3, 1), 7, 29), ("c", day(2023, 1, 1), 7, 0),
    ]
    assert [r.paid_dpd for r in dpd_from_payments(silver, payments).where("loan_id >= 'd'").collect()] == [None, None]


def test_a_task_sorts_a_bounded_number_of_loans(spark):
    day = dt.date(2024, 1, 1)
    silver = spark.createDataFrame(
        [(f"L{i}", day, 0, day, 10, "100.00") for i in range(2000)],
        "loan_id string, snapshot_date date, dpd int, loan_start_date date, tenure int, loan_amt_text string",
    )
    payments = spark.createDataFrame([(f"P{i}", f"L{i}", day, 1000) for i in range(2000)], "payment_id string, loan_id string, paid_on date, amount_cents long")
    tasks = dpd_from_payments(silver, payments, lines_per_task=100).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 2000 and max(t["count"] for t in tasks) < 150
