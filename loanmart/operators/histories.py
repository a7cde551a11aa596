"""Reports that follow loans and borrowers through the months: arrears spells, balances, payments, past loans."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(28,2)"


def month_number(day: Column) -> Column:
    """Months since year 0, so that differences count calendar months."""
    return F.year(day) * 12 + F.month(day)


def arrears_spells(silver: DataFrame, last_month: dt.date) -> DataFrame:
    """One row per unbroken run of month starts on which a loan is in arrears.

    A loan's dpd on a date is the greatest there; unknown dpd counts as arrears. A spell
    is 'open' if it reaches ``last_month``, 'cured' if the loan is seen on the next
    month start, else 'left'. One shuffle by loan serves both windows.
    """
    states = silver.groupBy("loan_id", "snapshot_date").agg(F.max("dpd").alias("dpd"))
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    late = (
        states.withColumn("next_date", F.lead("snapshot_date").over(by_date))
        .where(F.col("dpd").isNull() | (F.col("dpd") > 0))
        # Month number less row number stays the same as long as no month is missing.
        .withColumn("run", month_number(F.col("snapshot_date")) - F.row_number().over(by_date))
    )
    spells = late.groupBy("loan_id", "run").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.max("dpd").alias("worst_dpd"),
        F.max(F.struct("snapshot_date", "next_date"))["next_date"].alias("next_date"),
    )
    outcome = (
        F.when(F.col("last_date") == F.lit(last_month), "open")
        .when(F.col("next_date") == F.add_months("last_date", 1), "cured")
        .otherwise("left")
    )
    number = F.row_number().over(Window.partitionBy("loan_id").orderBy("first_date"))
    return spells.select(
        "loan_id", number.alias("spell_no"), "first_date", "last_date", "months", "worst_dpd", outcome.alias("outcome")
    )


def balance_roll_forward(silver: DataFrame, months: Sequence[dt.date]) -> DataFrame:
    """How the balance moved from each month to the next: opening, joined, left, repaid, unexplained, closing.

    A loan counts on a date with its row of the greatest balance, in cents. Each loan
    looks at its own neighbouring months, so one aggregation by date gives every sum.
    """
    cents = lambda name: F.round(F.col(name).cast("double").try_cast("decimal(38,10)"), 2).try_cast(MONEY)
    state = silver.groupBy("loan_id", "snapshot_date").agg(F.max(F.struct("balance", "paid_amt")).alias("s"))
    state = state.select("loan_id", "snapshot_date", "s.*").withColumns({"balance": cents("balance"), "paid_amt": cents("paid_amt")})
    by_date = Window.partitionBy("loan_id").orderBy("snapshot_date")
    stays = F.coalesce(F.lead("snapshot_date").over(by_date) == F.add_months("snapshot_date", 1), F.lit(False))
    stayed = F.coalesce(F.lag("snapshot_date").over(by_date) == F.add_months("snapshot_date", -1), F.lit(False))
    sums = (
        state.withColumns({"stays": stays, "stayed": stayed}).groupBy("snapshot_date").agg(
            F.sum("balance").alias("closing"),
            F.sum(F.when(~F.col("stayed"), F.col("balance"))).alias("joined"),
            F.sum(F.when(F.col("stayed"), F.col("paid_amt"))).alias("repaid"),
            F.sum(F.when(~F.col("stays"), F.col("balance"))).alias("leaving"),
        )
    )
    calendar = silver.sparkSession.createDataFrame([(d,) for d in months], "snapshot_date date")
    amount = lambda name: F.coalesce(F.col(name), F.lit(0)).cast(MONEY)
    # One row a month from here on.
    monthly = calendar.join(sums, "snapshot_date", "left").select(
        "snapshot_date", *[amount(c).alias(c) for c in ("closing", "joined", "repaid", "leaving")]
    )
    before = Window.partitionBy().orderBy("snapshot_date")
    moved = monthly.withColumns(
        {"opening": F.lag("closing").over(before), "left_book": F.lag("leaving").over(before)}
    ).where(F.col("snapshot_date") > F.lit(min(months)))
    explained = F.col("opening") + F.col("joined") - F.col("left_book") - F.col("repaid")
    return moved.select(
        "snapshot_date", "opening", "joined", "left_book", "repaid",
        (F.col("closing") - explained).cast(MONEY).alias("unexplained"), "closing",
    )


def borrower_history_at_origination(silver: DataFrame, gold: DataFrame, threshold: int = 30) -> DataFrame:
    """What was known of each new loan's borrower before it began, and the loan's own label.

    The history is summed up per borrower and date first. A new loan meets only the
    row of its own start date, so a borrower with a large share of all loans costs a
    row a date and not every pair of their loans.
    """
    known = silver.where(F.col("Customer_ID").isNotNull())
    new = known.where((F.col("mob") == 0) & (F.col("snapshot_date") == F.col("loan_start_date"))).select(
        "loan_id", "Customer_ID", "loan_start_date"
    ).distinct()

    bad_date = F.when(F.col("dpd") >= threshold, F.col("snapshot_date"))
    loans = known.groupBy("Customer_ID", "loan_id").agg(F.min("snapshot_date").alias("seen"), F.min(bad_date).alias("bad"))
    none = F.lit(0).cast("long")
    events = (
        known.groupBy("Customer_ID", "snapshot_date").agg(F.max("dpd").alias("dpd"))
        .select("Customer_ID", "snapshot_date", none.alias("loans"), none.alias("bad_loans"), "dpd")
        .union(loans.groupBy("Customer_ID", "seen").agg(F.count(F.lit(1)), none, F.lit(None).cast("int")))
        .union(loans.where("bad is not null").groupBy("Customer_ID", "bad").agg(none, F.count(F.lit(1)), F.lit(None).cast("int")))
    )
    by_date = events.groupBy("Customer_ID", "snapshot_date").agg(
        F.sum("loans").alias("loans"), F.sum("bad_loans").alias("bad_loans"), F.max("dpd").alias("dpd")
    )
    before = Window.partitionBy("Customer_ID").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, -1)
    months = month_number(F.col("snapshot_date")) - month_number(F.min("snapshot_date").over(before))
    history = by_date.select(
        "Customer_ID",
        F.col("snapshot_date").alias("loan_start_date"),
        F.coalesce(F.sum("loans").over(before), none).alias("prior_loans"),
        F.coalesce(F.sum("bad_loans").over(before), none).alias("prior_bad_loans"),
        F.max("dpd").over(before).alias("worst_prior_dpd"),
        months.cast("int").alias("months_known"),
    )
    labels = gold.groupBy("loan_id").agg(F.max("label").alias("label"))
    return new.join(history, ["Customer_ID", "loan_start_date"]).join(labels, "loan_id", "left").select(
        "loan_id", "Customer_ID", "loan_start_date", "prior_loans", "prior_bad_loans", "worst_prior_dpd", "months_known", "label"
    )


LINES_PER_TASK = 500_000


def dpd_from_payments(silver: DataFrame, payments: DataFrame, lines_per_task: int = LINES_PER_TASK) -> DataFrame:
    """Days past due by what each loan has really paid, beside silver's value: paid_dpd and dpd.

    ``silver`` carries the loan amount's delivered text as ``loan_amt_text``. A loan owes
    equal monthly installments from its start date on, and payments settle the oldest
    first. Payments and snapshots are put in one line per loan, whose running sum is
    what had been paid by each snapshot. The loans are dealt over so many tasks that each
    sorts about ``lines_per_task`` payments and snapshots, however large the tables are.
    """
    tasks = -(-(silver.count() + payments.count()) // lines_per_task) or 1
    paid = payments.where("paid_on is not null").repartition(tasks, "payment_id").dropDuplicates(["payment_id"]).select(
        "loan_id", F.col("paid_on").alias("day"), F.col("amount_cents").alias("cents")
    )
    snapshots = silver.select(
        "loan_id", F.col("snapshot_date").alias("day"),
        F.struct("dpd", "loan_start_date", "tenure", F.col("loan_amt_text").try_cast("decimal(24,8)").alias("amount")).alias("row"),
    )
    line = snapshots.unionByName(paid, allowMissingColumns=True).repartition(tasks, "loan_id")
    so_far = Window.partitionBy("loan_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = line.withColumn("cents", F.coalesce(F.sum("cents").over(so_far), F.lit(0))).where("row is not null").select(
        "loan_id", F.col("day").alias("snapshot_date"), "row.*", F.greatest("cents", F.lit(0)).alias("cents")
    )
    # Installments settled in full: the whole part of paid / (amount / tenure), without rounding in between.
    owed = (F.col("tenure") > 0) & (F.col("amount") > 0) & F.col("loan_start_date").isNotNull()
    settled = F.when(owed, F.expr("(cast(cents as decimal(20, 0)) * tenure) div (amount * 100)"))
    late = F.datediff("snapshot_date", F.add_months("loan_start_date", F.col("settled").cast("int")))
    return found.withColumn("settled", F.least(settled, F.col("tenure").cast("long"))).select(
        "loan_id", "snapshot_date", "dpd",
        F.when(owed, F.when(F.col("settled") >= F.col("tenure"), 0).otherwise(F.greatest(late, F.lit(0)))).alias("paid_dpd"),
    )
