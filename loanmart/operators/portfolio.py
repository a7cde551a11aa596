"""Portfolio monitoring reports over the silver and gold stores.

Distinct counts are written as two-level aggregations (first by the group and
the counted key, then by the group). The first level combines rows on each
task before anything is shuffled, so a borrower holding a large share of all
rows costs one row per task, not one task holding all of that borrower's rows.
Money sums add the stored 32-bit values in 64-bit floating point.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.delinquency import DPD_BUCKETS, dpd_bucket
from loanmart.functions.labels import default_flag

STANDARD_THRESHOLD = 30
TOP_K_SALT_BUCKETS = 64


def _dsum(name: str) -> Column:
    return F.sum(F.col(name).cast("double"))


def _positive(name: str) -> Column:
    return F.when(F.col(name) > 0, F.col(name))


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    tie_key: str,
    rank_name: str = "rank",
    salt_buckets: int = TOP_K_SALT_BUCKETS,
) -> DataFrame:
    """Top ``k`` rows per group in two rounds.

    Round one ranks within (group, hash(tie_key) mod ``salt_buckets``) and
    keeps k rows from each; round two ranks those survivors per group. No task
    ever sorts more than one salt bucket of a group, so a group with millions
    of members is spread over many tasks.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(tie_key)), F.lit(salt_buckets))
    )
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order)
    survivors = (
        salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(rank_name, F.row_number().over(final).cast("int")).where(
        F.col(rank_name) <= k
    )


# ---------------------------------------------------------------- snapshots
def portfolio_summary_by_snapshot(silver: DataFrame, threshold: int = STANDARD_THRESHOLD) -> DataFrame:
    """Loans, rows, balance, arrears and loans at or beyond the threshold per date."""
    per_loan = silver.groupBy("snapshot_date", "loan_id").agg(
        F.count(F.lit(1)).alias("rows"),
        _dsum("balance").alias("balance"),
        F.sum(_positive("overdue_amt").cast("double")).alias("arrears"),
        F.max((F.col("dpd") >= threshold).cast("int")).alias("is_bad"),
    )
    return per_loan.groupBy("snapshot_date").agg(
        F.count(F.col("loan_id")).alias("loans"),
        F.sum("rows").cast("long").alias("rows"),
        F.sum("balance").alias("balance"),
        F.coalesce(F.sum("arrears"), F.lit(0.0)).alias("arrears"),
        F.count_if((F.col("is_bad") == 1) & F.col("loan_id").isNotNull()).alias("loans_30_plus"),
    )


def delinquency_bucket_summary(silver: DataFrame) -> DataFrame:
    """Rows, balance and overdue amount per date and days-past-due bucket."""
    return silver.groupBy("snapshot_date", dpd_bucket(F.col("dpd")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"),
        _dsum("balance").alias("balance"),
        _dsum("overdue_amt").alias("overdue"),
    )


def payment_coverage_by_snapshot(silver: DataFrame) -> DataFrame:
    """Amounts due and paid per date and the share paid (NULL when nothing fell due)."""
    return (
        silver.groupBy("snapshot_date")
        .agg(_dsum("due_amt").alias("due"), _dsum("paid_amt").alias("paid"))
        .withColumn(
            "coverage",
            F.when(F.col("due") != 0, F.col("paid") / F.col("due")),
        )
    )


def credit_balance_report(silver: DataFrame) -> DataFrame:
    """Rows and loans in credit (negative arrears) per date, with the credit held."""
    credit = silver.where(F.col("overdue_amt") < 0)
    per_loan = credit.groupBy("snapshot_date", "loan_id").agg(
        F.count(F.lit(1)).alias("rows"), _dsum("overdue_amt").alias("overdue")
    )
    return per_loan.groupBy("snapshot_date").agg(
        F.sum("rows").cast("long").alias("rows"),
        F.count(F.col("loan_id")).alias("loans"),
        (-F.sum("overdue")).alias("credit"),
    )


def distinct_customers_by_snapshot(silver: DataFrame) -> DataFrame:
    """Exact distinct borrowers (non-NULL, exact text) and loans per date."""
    customers = (
        silver.where(F.col("Customer_ID").isNotNull())
        .select("snapshot_date", "Customer_ID")
        .distinct()
        .groupBy("snapshot_date")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    loans = (
        silver.select("snapshot_date", "loan_id")
        .distinct()
        .groupBy("snapshot_date")
        .agg(F.count(F.col("loan_id")).alias("loans"))
    )
    return loans.join(customers, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        "loans",
    )


def approx_distinct_customers_by_snapshot(silver: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct borrowers per date with a fixed-size HLL sketch per date.

    With 2^16 registers the relative standard error is about 0.4%; small sets
    are held as exact coupon lists before the sketch switches to registers.
    """
    return silver.groupBy("snapshot_date").agg(
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("Customer_ID"), lg_config_k)), F.lit(0)
        )
        .cast("long")
        .alias("customers_estimate")
    )


def approx_dpd_quantiles_by_snapshot(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of dpd per date (values that occur on the date)."""
    q = F.percentile_approx(F.col("dpd"), [0.5, 0.9, 0.99], accuracy)
    return (
        silver.where(F.col("dpd").isNotNull())
        .groupBy("snapshot_date")
        .agg(q.alias("q"))
        .select(
            "snapshot_date",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            F.col("q")[2].cast("int").alias("p99"),
        )
    )


def first_missed_month_cohorts(silver: DataFrame) -> DataFrame:
    """Snapshot rows and loans by the month their first missed installment fell in."""
    rows = silver.where(F.col("first_missed_date").isNotNull()).select(
        F.trunc("first_missed_date", "month").alias("missed_month"), "loan_id"
    )
    per_loan = rows.groupBy("missed_month", "loan_id").agg(F.count(F.lit(1)).alias("rows"))
    return per_loan.groupBy("missed_month").agg(
        F.sum("rows").cast("long").alias("rows"), F.count(F.col("loan_id")).alias("loans")
    )


def origination_volume_by_month(silver: DataFrame) -> DataFrame:
    """New loans and principal per origination month, from month-on-book-zero rows.

    Principal sums each distinct (loan, amount) pair once, so a loan delivered
    twice is not counted twice.
    """
    at_zero = silver.where(F.col("mob") == 0).select(
        F.trunc("loan_start_date", "month").alias("start_month"), "loan_id", "loan_amt"
    )
    pairs = at_zero.distinct()
    per_loan = pairs.groupBy("start_month", "loan_id").agg(_dsum("loan_amt").alias("principal"))
    return per_loan.groupBy("start_month").agg(
        F.count(F.col("loan_id")).alias("new_loans"),
        F.sum("principal").alias("principal"),
    )


# ---------------------------------------------------------------- borrowers
def customer_exposure(silver_snapshot: DataFrame) -> DataFrame:
    """Loans, balance, arrears and worst dpd per borrower (exact text; NULL is one group)."""
    per_loan = silver_snapshot.groupBy("Customer_ID", "loan_id").agg(
        _dsum("balance").alias("balance"),
        F.sum(_positive("overdue_amt").cast("double")).alias("arrears"),
        F.max("dpd").alias("worst_dpd"),
    )
    return per_loan.groupBy("Customer_ID").agg(
        F.count(F.col("loan_id")).alias("loans"),
        F.sum("balance").alias("balance"),
        F.coalesce(F.sum("arrears"), F.lit(0.0)).alias("arrears"),
        F.max("worst_dpd").alias("worst_dpd"),
    )


def customer_label_summary(gold: DataFrame) -> DataFrame:
    """Labelled and bad loans per borrower under one label definition."""
    per_loan = gold.groupBy("Customer_ID", "loan_id").agg(F.max("label").alias("label"))
    return (
        per_loan.groupBy("Customer_ID")
        .agg(
            F.count(F.col("loan_id")).alias("labelled_loans"),
            F.count_if((F.col("label") == 1) & F.col("loan_id").isNotNull()).alias("bad_loans"),
        )
        .withColumn("bad_share", F.col("bad_loans") / F.col("labelled_loans"))
    )


def top_customers_by_arrears(silver: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` borrowers with the largest arrears on each date (ties by Customer_ID)."""
    arrears = (
        silver.where(F.col("Customer_ID").isNotNull())
        .groupBy("snapshot_date", "Customer_ID")
        .agg(F.sum(_positive("overdue_amt").cast("double")).alias("arrears"))
        .where(F.col("arrears") > 0)
    )
    ranked = top_k_per_group(
        arrears,
        ["snapshot_date"],
        [F.col("arrears").desc(), F.col("Customer_ID").asc()],
        k,
        tie_key="Customer_ID",
    )
    return ranked.select("snapshot_date", "rank", "Customer_ID", "arrears")


def concurrent_loans_per_customer(silver: DataFrame) -> DataFrame:
    """Borrowers with two or more distinct loans on the same date, with their balance."""
    per_loan = (
        silver.where(F.col("Customer_ID").isNotNull())
        .groupBy("snapshot_date", "Customer_ID", "loan_id")
        .agg(_dsum("balance").alias("balance"))
    )
    return (
        per_loan.groupBy("snapshot_date", "Customer_ID")
        .agg(F.count(F.col("loan_id")).alias("loans"), F.sum("balance").alias("balance"))
        .where(F.col("loans") >= 2)
    )


# ------------------------------------------------------------------- labels
def label_rate_by_snapshot(gold: DataFrame) -> DataFrame:
    """Labelled rows, bad rows and bad rate per label definition and date."""
    return (
        gold.groupBy("label_def", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col("label") == 1).alias("bad"))
        .withColumn("bad_rate", F.col("bad") / F.col("labelled"))
    )


def amount_band(loan_amt: Column) -> Column:
    """Loan size band: '<2500', '2500-9999', '10000-49999', '>=50000'."""
    return (
        F.when(loan_amt < 2500, "<2500")
        .when(loan_amt < 10000, "2500-9999")
        .when(loan_amt < 50000, "10000-49999")
        .otherwise(">=50000")
    )


def label_rate_by_amount_band(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Share of bad labels by loan size band among rows at the labelling mob."""
    at_mob = silver.where(F.col("mob") == mob)
    return (
        at_mob.groupBy(amount_band(F.col("loan_amt")).alias("band"))
        .agg(
            F.count(F.lit(1)).alias("labelled"),
            F.count_if(F.col("dpd") >= dpd).alias("bad"),
        )
        .withColumn("bad_rate", F.col("bad") / F.col("labelled"))
    )


def borderline_labels(silver: DataFrame, dpd: int = 30, mob: int = 6) -> DataFrame:
    """Rows labelled good although in arrears, with the reason they fell short."""
    rows = silver.where(
        (F.col("mob") == mob)
        & (F.col("overdue_amt") > 0)
        & (default_flag(F.col("dpd"), F.lit(dpd)) == 0)
    )
    reason = (
        F.when(F.col("dpd").isNull(), "no_dpd")
        .when(F.col("dpd").isin(28, 29), "short_month")
        .otherwise("under_threshold")
    )
    return rows.select("loan_id", "snapshot_date", "dpd", "overdue_amt", reason.alias("reason"))


def label_definition_agreement(
    silver: DataFrame, dpd_a: int = 30, dpd_b: int = 90, mob: int = 6
) -> DataFrame:
    """Cross-tabulation of two thresholds' labels on the rows at one mob."""
    return (
        silver.where(F.col("mob") == mob)
        .groupBy(
            default_flag(F.col("dpd"), F.lit(dpd_a)).alias("label_a"),
            default_flag(F.col("dpd"), F.lit(dpd_b)).alias("label_b"),
        )
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# -------------------------------------------------------------- loan panels
def loan_states(silver: DataFrame) -> DataFrame:
    """One state per (loan, date): the greatest dpd there (NULL only if all are NULL) and its bucket.

    The result is hash-partitioned by loan_id, so per-loan windows on it need
    no further shuffle.
    """
    return (
        silver.select("loan_id", "snapshot_date", "dpd")
        .repartition("loan_id")
        .groupBy("loan_id", "snapshot_date")
        .agg(F.max("dpd").alias("dpd"))
        .withColumn("bucket", dpd_bucket(F.col("dpd")))
    )


def month_transitions(silver: DataFrame) -> DataFrame:
    """Each loan's state on month start d paired with its state on d plus one month."""
    states = loan_states(silver)
    by_loan = Window.partitionBy("loan_id").orderBy("snapshot_date")
    return (
        states.withColumn("next_date", F.lead("snapshot_date").over(by_loan))
        .withColumn("next_dpd", F.lead("dpd").over(by_loan))
        .withColumn("next_bucket", F.lead("bucket").over(by_loan))
        .where(F.col("next_date") == F.add_months(F.col("snapshot_date"), 1))
    )


def roll_rate_matrix(silver: DataFrame) -> DataFrame:
    """Month-to-month transition counts and shares between dpd buckets."""
    counts = (
        month_transitions(silver)
        .groupBy(F.col("bucket").alias("from_bucket"), F.col("next_bucket").alias("to_bucket"))
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    per_from = Window.partitionBy("from_bucket")
    return counts.withColumn("share", F.col("loans") / F.sum("loans").over(per_from))


def cure_rate_by_snapshot(silver: DataFrame, dates: Sequence[dt.date], threshold: int = 30) -> DataFrame:
    """Share of loans at or beyond ``threshold`` one month that are current the next month.

    One row for every requested date after the first, zero counts included.
    """
    spark = silver.sparkSession
    moves = month_transitions(silver).where(F.col("dpd") >= threshold)
    per_date = moves.groupBy(F.col("next_date").alias("snapshot_date")).agg(
        F.count(F.lit(1)).alias("delinquent"),
        F.count_if(F.col("next_dpd") == 0).alias("cured"),
    )
    cal = spark.createDataFrame([(d,) for d in sorted(dates)[1:]], "snapshot_date date")
    return cal.join(per_date, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("delinquent", F.lit(0)).cast("long").alias("delinquent"),
        F.coalesce("cured", F.lit(0)).cast("long").alias("cured"),
        F.when(F.col("delinquent") > 0, F.col("cured") / F.col("delinquent")).alias("cure_rate"),
    )


def loan_latest_snapshot(silver: DataFrame, as_of: dt.date) -> DataFrame:
    """Each loan's most recent row on or before ``as_of``.

    Among rows of that date the worst wins: greatest dpd (NULL lowest), then
    greatest overdue amount, then greatest balance. One aggregation with a
    struct maximum, which Spark combines on each task before the shuffle.
    """
    pick = F.max(
        F.struct(
            F.col("snapshot_date"),
            F.col("dpd").isNotNull().alias("has_dpd"),
            F.col("dpd"),
            F.col("overdue_amt"),
            F.col("balance"),
            F.col("Customer_ID"),
            F.col("mob"),
        )
    )
    latest = silver.where(F.col("snapshot_date") <= F.lit(as_of)).groupBy("loan_id").agg(
        pick.alias("s")
    )
    return latest.select(
        "loan_id",
        F.col("s.Customer_ID").alias("Customer_ID"),
        F.col("s.snapshot_date").alias("snapshot_date"),
        F.col("s.mob").alias("mob"),
        F.col("s.balance").alias("balance"),
        F.col("s.overdue_amt").alias("overdue_amt"),
        F.col("s.dpd").alias("dpd"),
    )


def write_off_candidates(silver: DataFrame, min_dpd: int = 90) -> DataFrame:
    """Loans at or beyond ``min_dpd`` with a balance outstanding on their latest date."""
    per_date = (
        silver.select("loan_id", "snapshot_date", "dpd", "balance")
        .repartition("loan_id")
        .groupBy("loan_id", "snapshot_date")
        .agg(F.max("dpd").alias("dpd"), F.max("balance").alias("balance"))
    )
    latest = per_date.groupBy("loan_id").agg(
        F.max(F.struct("snapshot_date", "dpd", "balance")).alias("s")
    )
    return latest.select(
        "loan_id",
        F.col("s.snapshot_date").alias("snapshot_date"),
        F.col("s.dpd").alias("dpd"),
        F.col("s.balance").alias("balance"),
    ).where((F.col("dpd") >= min_dpd) & (F.col("balance") > 0))


def panel_gap_report(silver: DataFrame) -> DataFrame:
    """Loans whose monthly history misses month starts between its first and last snapshot."""
    dates = silver.select("loan_id", "snapshot_date").distinct()
    per_loan = dates.groupBy("loan_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count("snapshot_date").alias("present"),
    )
    expected = (
        (F.year("last_date") * 12 + F.month("last_date"))
        - (F.year("first_date") * 12 + F.month("first_date"))
        + 1
    )
    return (
        per_loan.select(
            "loan_id",
            "first_date",
            "last_date",
            expected.cast("int").alias("expected"),
            F.col("present").cast("int").alias("present"),
        )
        .withColumn("missing", (F.col("expected") - F.col("present")).cast("int"))
        .where(F.col("missing") > 0)
    )


def installment_sequence_anomalies(silver: DataFrame) -> DataFrame:
    """Rows whose mob disagrees with the calendar months since the loan started."""
    expected = (F.year("snapshot_date") * 12 + F.month("snapshot_date")) - (
        F.year("loan_start_date") * 12 + F.month("loan_start_date")
    )
    return (
        silver.where(F.col("loan_start_date").isNotNull() & F.col("snapshot_date").isNotNull())
        .select("loan_id", "snapshot_date", "mob", expected.cast("int").alias("expected_mob"))
        .where(F.col("mob") != F.col("expected_mob"))
    )
