"""Bad-rate curves: the share of snapshot rows at or beyond a days-past-due threshold.

Every curve is a grouped average, so Spark aggregates partially on each task
and shuffles one small row per (task, group); the silver rows never move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.labels import default_flag
from loanmart.operators.silver import SILVER_COLUMNS

STANDARD_THRESHOLD = 30
STANDARD_CUTOFF = dt.date(2024, 1, 1)
FINAL_INSTALLMENT = 10


def completed_loans(silver: DataFrame, cutoff: dt.date = STANDARD_CUTOFF) -> DataFrame:
    """Rows of loans started strictly before ``cutoff`` (a NULL start date drops the row).

    The tenure is not consulted: "completed" means "old enough".
    """
    return silver.where(F.col("loan_start_date") < F.lit(cutoff))


def flag_rows(silver: DataFrame, threshold: int = STANDARD_THRESHOLD) -> DataFrame:
    """Add ``dpd_flag``: 1 when dpd >= threshold, else 0 (NULL dpd gives 0)."""
    return silver.withColumn("dpd_flag", default_flag(F.col("dpd"), F.lit(threshold)))


def bad_rate_by_mob(flagged: DataFrame) -> DataFrame:
    """Unweighted mean of ``dpd_flag`` per mob, ordered by mob."""
    return (
        flagged.groupBy("mob")
        .agg(F.avg("dpd_flag").cast("double").alias("bad_rate"))
        .orderBy("mob")
    )


def vintage_analysis(
    silver: DataFrame,
    threshold: int = STANDARD_THRESHOLD,
    cutoff: dt.date = STANDARD_CUTOFF,
) -> DataFrame:
    """The bad-rate curve: share of cohort rows at or beyond ``threshold`` per mob.

    A loan that caught up counts as good at later mobs; repeated rows count
    each time.
    """
    return bad_rate_by_mob(flag_rows(completed_loans(silver, cutoff), threshold))


def final_installment_bads(
    silver: DataFrame,
    threshold: int = STANDARD_THRESHOLD,
    cutoff: dt.date = STANDARD_CUTOFF,
    installment: int = FINAL_INSTALLMENT,
) -> DataFrame:
    """The flagged cohort's rows at one installment number, bad and good alike."""
    cohort = flag_rows(completed_loans(silver, cutoff), threshold)
    return cohort.where(F.col("installment_num") == installment).select(
        *SILVER_COLUMNS, "dpd_flag"
    )


def vintage_curves_by_origination_month(
    silver: DataFrame, threshold: int = STANDARD_THRESHOLD
) -> DataFrame:
    """Bad-rate curve per origination month (vintage) and mob."""
    bad = F.col("dpd") >= threshold
    return (
        silver.where(F.col("loan_start_date").isNotNull())
        .groupBy(F.trunc("loan_start_date", "month").alias("vintage"), "mob")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(bad).alias("bad_rows"),
        )
        .withColumn("bad_rate", F.col("bad_rows") / F.col("rows"))
    )


def bad_rate_curves_by_threshold(
    silver: DataFrame,
    thresholds: DataFrame,
    cutoff: dt.date = STANDARD_CUTOFF,
) -> DataFrame:
    """The curve once per threshold, a column ``dpd_threshold``, from a single pass over the cohort.

    The cohort is first counted per month on book and days past due. That small table
    meets each threshold it reaches; a row without loans that reaches every threshold
    keeps the months whose rate is 0.
    """
    counts = completed_loans(silver, cutoff).groupBy("mob", "dpd").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("mob").agg(F.sum("n").alias("rows"))
    every = totals.select("mob", F.lit(2**31 - 1).alias("dpd"), F.lit(0).cast("long").alias("n"))
    reached = counts.union(every).join(thresholds, F.col("dpd") >= F.col("dpd_threshold"))
    bad = reached.groupBy("dpd_threshold", "mob").agg(F.sum("n").alias("bad"))
    return bad.join(totals, bad["mob"].eqNullSafe(totals["mob"])).select(
        "dpd_threshold", bad["mob"], (F.col("bad") / F.col("rows")).alias("bad_rate")
    )


def bad_rate_by_tenure_and_mob(
    silver: DataFrame,
    threshold: int = STANDARD_THRESHOLD,
    cutoff: dt.date = STANDARD_CUTOFF,
) -> DataFrame:
    """The curve split by loan tenure."""
    return (
        completed_loans(silver, cutoff)
        .groupBy("tenure", "mob")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.avg(default_flag(F.col("dpd"), F.lit(threshold))).cast("double").alias("bad_rate"),
        )
    )


def ever_bad_curve(
    silver: DataFrame,
    threshold: int = STANDARD_THRESHOLD,
    cutoff: dt.date = STANDARD_CUTOFF,
) -> DataFrame:
    """Cumulative default curve: share of loans seen at each mob that were ever bad by then.

    One shuffle by loan_id: each loan's first bad mob is a window minimum over
    its rows, then (loan, mob) pairs are de-duplicated in place (the data is
    already partitioned by loan) and counted per mob with partial aggregation.
    """
    cohort = completed_loans(silver, cutoff).select("loan_id", "mob", "dpd")
    per_loan = Window.partitionBy("loan_id")
    first_bad = cohort.repartition("loan_id").withColumn(
        "first_bad_mob",
        F.min(F.when(F.col("dpd") >= threshold, F.col("mob"))).over(per_loan),
    )
    seen = first_bad.select("loan_id", "mob", "first_bad_mob").dropDuplicates(["loan_id", "mob"])
    return (
        seen.groupBy("mob")
        .agg(
            F.count(F.lit(1)).alias("loans"),
            F.count_if(F.col("first_bad_mob") <= F.col("mob")).alias("ever_bad"),
        )
        .withColumn("ever_bad_rate", F.col("ever_bad") / F.col("loans"))
    )


def time_to_first_default(silver: DataFrame, threshold: int = STANDARD_THRESHOLD) -> DataFrame:
    """First snapshot (and mob, dpd there) at which each loan reached the threshold."""
    bad = silver.where(F.col("dpd") >= threshold).select("loan_id", "snapshot_date", "mob", "dpd")
    per_date = (
        bad.repartition("loan_id")
        .groupBy("loan_id", "snapshot_date")
        .agg(F.min("mob").alias("mob"), F.max("dpd").alias("dpd"))
    )
    first = per_date.groupBy("loan_id").agg(
        F.min(F.struct("snapshot_date", "mob", "dpd")).alias("first")
    )
    return first.select(
        "loan_id",
        F.col("first.snapshot_date").alias("first_bad_date"),
        F.col("first.mob").alias("first_bad_mob"),
        F.col("first.dpd").alias("dpd_then"),
    )


def vintage_default_projection(silver: DataFrame, threshold: int = STANDARD_THRESHOLD) -> DataFrame:
    """Project each vintage's share of ever-defaulted loans to the last month on book seen in the data.

    Every rate divides by all loans of the vintage, so loans that have ended still
    count. From one month on book to the next, the defaults of all vintages seen at both
    grow by a common factor; a vintage's rate is carried on by the factors from
    its own last month on. A vintage without defaults has nothing to multiply and gets
    the share of loans that defaulted after that month in the others. One row per vintage.
    """
    rows = silver.where(F.col("loan_start_date").isNotNull()).select(
        F.trunc("loan_start_date", "month").alias("vintage"), "loan_id", "mob", "dpd"
    )
    per_loan = rows.groupBy("vintage", "loan_id").agg(
        F.min(F.when(F.col("dpd") >= threshold, F.col("mob"))).alias("mob")
    )
    loans = per_loan.groupBy("vintage").agg(F.count(F.lit(1)).alias("loans"))
    newly_bad = per_loan.where("mob is not null").groupBy("vintage", "mob").agg(F.count(F.lit(1)).alias("newly_bad"))
    # From here on a row per vintage and month on book.
    by_mob = Window.partitionBy("vintage").orderBy("mob")
    triangle = (
        rows.select("vintage", "mob").distinct().join(newly_bad, ["vintage", "mob"], "left").join(loans, "vintage")
        .withColumn("bad", F.coalesce(F.sum("newly_bad").over(by_mob), F.lit(0)))
        .withColumns({"next_mob": F.lead("mob").over(by_mob), "next_bad": F.lead("bad").over(by_mob)})
    )
    steps = triangle.where(F.col("next_mob") == F.col("mob") + 1).groupBy("mob").agg(
        F.coalesce(F.try_divide(F.sum("next_bad"), F.sum("bad")), F.lit(1.0)).alias("factor"),
        (F.sum(F.col("next_bad") - F.col("bad")) / F.sum("loans")).alias("added"),
    )
    onwards = Window.partitionBy().orderBy(F.col("mob").desc())
    ahead = steps.select(
        "mob", F.exp(F.sum(F.log("factor")).over(onwards)).alias("growth"), F.sum("added").over(onwards).alias("added")
    )
    rate = F.col("bad") / F.col("loans")
    projected = F.when(F.col("bad") > 0, rate * F.coalesce("growth", F.lit(1.0))).otherwise(F.coalesce("added", F.lit(0.0)))
    return (
        triangle.withColumn("projected_to_mob", F.max("mob").over(Window.partitionBy()))
        .where("next_mob is null").join(ahead, "mob", "left")
        .select(
            "vintage", F.col("mob").alias("last_observed_mob"), "loans", rate.alias("observed_rate"),
            F.least(F.lit(1.0), projected).alias("projected_rate"), "projected_to_mob",
        )
    )
