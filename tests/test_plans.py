"""Plan shapes that the jobs rely on at scale."""

import datetime as dt

from pyspark.sql import functions as F

from loanmart.operators import portfolio
from loanmart.operators.silver import to_silver
from loanmart.plans import jobs

from compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_filter_reaches_the_scan(spark):
    ext = jobs.extract(spark, data_dir("sf0.001"))
    plan = _plan(ext.where(F.col("snapshot_date").isin(["2023-01-01", "2023-02-01"])))
    assert "PushedFilters: [In(snapshot_date" in plan or "PushedFilters: [IsNotNull(snapshot_date), In(snapshot_date" in plan


def test_silver_is_one_narrow_projection(spark):
    ext = jobs.extract(spark, data_dir("sf0.001"))
    plan = _plan(to_silver(ext))
    assert "Exchange" not in plan and "Python" not in plan


def test_store_reads_prune_partitions(spark):
    silver = jobs.standard_silver(spark, data_dir("sf0.001"))
    plan = _plan(silver.where(F.col("snapshot_date") == F.lit(dt.date(2023, 7, 1))))
    assert "PartitionFilters: [isnotnull(snapshot_date" in plan


def test_borrower_sums_aggregate_before_the_shuffle(spark):
    silver = jobs.standard_silver(spark, data_dir("sf0.001"))
    plan = _plan(portfolio.customer_exposure(silver))
    assert "partial_sum" in plan and "partial_max" in plan


def test_per_loan_windows_share_one_shuffle(spark):
    silver = jobs.standard_silver(spark, data_dir("sf0.001"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(portfolio.month_transitions(silver))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert plan.count("Exchange hashpartitioning(loan_id") == 1
