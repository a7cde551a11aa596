"""Borrowers that months have in common, estimated from small stored summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2^15 hashes a date, at most 256 KB: a standard error of about 0.6% of the borrowers on either of two dates.
SKETCH_BITS = 15


def borrower_summaries(silver: DataFrame, bits: int = SKETCH_BITS) -> DataFrame:
    """One theta sketch of the borrowers of each snapshot date; its size doesn't grow with their number."""
    return silver.groupBy("snapshot_date").agg(F.theta_sketch_agg("Customer_ID", bits).alias("borrowers"))


def returning_borrowers(summaries: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """Estimated borrowers shared by each two of ``dates``, and those of the first that the second lacks.

    Works on the summaries alone. A date without one has no borrowers.
    """
    calendar = summaries.sparkSession.createDataFrame(
        [(first, [d for d in dates if d > first]) for first in dates], "first_date date, later array<date>"
    )
    of = lambda name: summaries.select(F.col("snapshot_date").alias(f"{name}_date"), F.col("borrowers").alias(name))
    pairs = calendar.select("first_date", F.explode("later").alias("second_date"))
    found = pairs.join(of("first"), "first_date", "left").join(of("second"), "second_date", "left")
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    shared = size(F.theta_intersection("first", "second"))
    lost = F.when(F.col("second").isNull(), size("first")).otherwise(size(F.theta_difference("first", "second")))
    return found.select("first_date", "second_date", shared.alias("shared"), lost.alias("lost"))
