"""Estimates of the bad-rate curve's kin that say how sure they are: survival by age and bootstrap bands."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.curves import STANDARD_CUTOFF, STANDARD_THRESHOLD, bad_rate_by_mob, completed_loans, flag_rows
from loanmart.operators.histories import month_number

# How often a loan is drawn when as many are drawn as there are: once on average. Beyond 12 times is below 1e-10.
_DRAWN = np.cumsum([exp(-1) / factorial(n) for n in range(13)])


def default_survival_curve(silver: DataFrame, threshold: int = STANDARD_THRESHOLD) -> DataFrame:
    """Share of loans still free of default at each age in months, with its standard error (Kaplan-Meier).

    A loan is watched from the age of its first snapshot to that of its first default or else its
    last snapshot, so one that began before the window counts only from when it was seen, and
    one still running only as long as it was seen. Loans without a start date, and those in
    default on their first snapshot, are left out.

    One aggregation by loan; everything after it works on a small table of ages.
    """
    loans = silver.groupBy("loan_id").agg(
        F.min("loan_start_date").alias("start"),
        F.min("snapshot_date").alias("first"),
        F.max("snapshot_date").alias("last"),
        F.min(F.when(F.col("dpd") >= threshold, F.col("snapshot_date"))).alias("default"),
    )
    age = lambda day: month_number(F.col(day)) - month_number(F.col("start"))
    watched = loans.where("start is not null and (default is null or default > first)").withColumn("end", F.coalesce("default", "last"))
    spans = watched.groupBy(age("first").alias("entry"), age("end").alias("exit"), F.col("default").isNotNull().alias("defaulted")).count()
    ages = spans.where("exit > entry").select(F.explode(F.sequence(F.col("entry") + 1, "exit")).alias("age"), "exit", "defaulted", "count")
    at_age = ages.groupBy("age").agg(
        F.sum("count").alias("at_risk"),
        F.coalesce(F.sum(F.when(F.col("defaulted") & (F.col("age") == F.col("exit")), F.col("count"))), F.lit(0)).alias("defaults"),
    )
    so_far = Window.partitionBy().orderBy("age")  # one row for each age
    left = F.col("at_risk") - F.col("defaults")
    survival = F.product(left / F.col("at_risk")).over(so_far)
    spread = F.sqrt(F.sum(F.try_divide("defaults", F.col("at_risk") * left)).over(so_far))
    curve = at_age.withColumns({"survival": survival, "spread": spread})
    error = F.when(F.col("survival") > 0, F.col("survival") * F.col("spread")).otherwise(0.0)
    return curve.select(F.col("age").cast("int").alias("age"), "at_risk", "defaults", "survival", error.alias("std_error"))


def _draws(loan_hashes: np.ndarray, seed: int, replicates: int) -> np.ndarray:
    """How often each loan is drawn in each replicate, decided by its hash alone."""
    with np.errstate(over="ignore"):
        mixed = loan_hashes.astype(np.uint64)[:, None] + np.arange(1, replicates + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        mixed += np.uint64(seed % 2**64) * np.uint64(0xD1342543DE82EF95)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWN, (mixed >> np.uint64(11)) / 2.0**53).astype(float)


def bad_rate_confidence_bands(
    silver: DataFrame, threshold: int = STANDARD_THRESHOLD, cutoff: dt.date = STANDARD_CUTOFF,
    replicates: int = 1000, seed: int = 42,
) -> DataFrame:
    """The bad-rate curve with the middle 95% of the rates that redrawn cohorts give at each month on book.

    Loans are drawn whole, with all their months, by a Poisson bootstrap: each enters a replicate
    0, 1, 2 ... times, as its id and the seed decide, so the result doesn't depend on how the rows are
    split. All replicates are summed in one pass, within the tasks first.
    """
    flagged = flag_rows(completed_loans(silver, cutoff), threshold)
    by_month = flagged.groupBy("loan_id", "mob").agg(F.count(F.lit(1)).alias("n"), F.sum("dpd_flag").alias("bad"))
    loans = by_month.groupBy("loan_id").agg(F.collect_list(F.struct("mob", "n", "bad")).alias("months"))

    def redraw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at in range(0, len(batch), 2_000):
                part = batch.slice(at, 2_000)
                drawn = _draws(part.column(0).to_numpy(), seed, replicates)
                months = part.column(1).flatten().flatten()
                mob, n, bad = (column.to_numpy(zero_copy_only=False) for column in months)
                loan = np.repeat(np.arange(len(part)), part.column(1).value_lengths().to_numpy())
                for month in np.unique(mob):
                    own = mob == month
                    total = np.column_stack([n[own], bad[own]]).T @ drawn[loan[own]]
                    sums[int(month)] = sums.get(int(month), 0) + total
        for month, (n, bad) in sums.items():
            columns = [np.full(replicates, month, np.int32), np.arange(replicates, dtype=np.int32), n.astype(np.int64), bad.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["mob", "replicate", "n", "bad"])

    drawn = loans.select(F.xxhash64("loan_id"), "months").mapInArrow(redraw, "mob int, replicate int, n long, bad long")
    rates = drawn.groupBy("mob", "replicate").agg(F.try_divide(F.sum("bad"), F.sum("n")).alias("rate"))
    bands = rates.groupBy("mob").agg(F.percentile("rate", F.array(F.lit(0.025), F.lit(0.975))).alias("band"))
    curve = bad_rate_by_mob(flagged)
    return curve.join(bands, "mob").select(
        "mob", "bad_rate", *[F.coalesce(F.col("band")[i], "bad_rate").alias(name) for i, name in enumerate(("low", "high"))]
    )
