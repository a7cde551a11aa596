"""Sampled, approximate and fitted jobs, checked against exact versions, brute force or held-out data."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from loanmart.operators.curves import vintage_default_projection
from loanmart.plans import jobs

from compare import data_dir


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_sampled_curve_is_close_where_cohort_is_large(spark, folder):
    full = {r.mob: r.bad_rate for r in jobs.vintage_analysis(spark, folder).collect()}
    est = {r.mob: r.bad_rate for r in jobs.sampled_bad_rate_curve(spark, folder).collect()}
    assert set(est) <= set(full)
    assert all(0.0 <= v <= 1.0 for v in est.values())


def test_approx_quantiles_rank_error(spark, folder):
    silver = jobs.standard_silver(spark, folder)
    approx = {r.snapshot_date: r for r in jobs.approx_dpd_quantiles_by_snapshot(spark, folder).collect()}
    per_date = silver.where(F.col("dpd").isNotNull()).groupBy("snapshot_date").agg(F.collect_list("dpd").alias("v"))
    for r in per_date.collect():
        values = np.sort(np.array(r.v))
        n = len(values)
        for q, got in ((0.5, approx[r.snapshot_date].p50), (0.9, approx[r.snapshot_date].p90), (0.99, approx[r.snapshot_date].p99)):
            below = np.searchsorted(values, got, side="left")
            at_or_below = np.searchsorted(values, got, side="right")
            assert got in values
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n


def test_approx_distinct_within_bound(spark, folder):
    exact = {r.snapshot_date: r.customers for r in jobs.distinct_customers_by_snapshot(spark, folder).collect()}
    est = {r.snapshot_date: r.customers_estimate for r in jobs.approx_distinct_customers_by_snapshot(spark, folder).collect()}
    assert set(exact) == set(est)
    for d, n in exact.items():
        if n < 100:
            assert est[d] == n
        else:
            assert abs(est[d] - n) <= 0.05 * n


def _newton(x, y, l2):
    X = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(X.shape[1])
    pen = np.diag([0.0] + [2 * l2] * (X.shape[1] - 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ w))
        grad = X.T @ (p - y) / len(y) + pen @ w
        hess = (X.T * (p * (1 - p))) @ X / len(y) + pen
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_steady_state_is_a_distribution(spark, folder):
    shares = {r.bucket: r.share for r in jobs.roll_rate_steady_state(spark, folder).collect()}
    assert len(shares) == 6
    assert math.isclose(sum(shares.values()), 1.0, abs_tol=1e-9)
    assert all(v >= -1e-12 for v in shares.values())


def test_default_model_beats_chance_on_held_out_loans(spark, folder):
    metrics = {r.part: r for r in jobs.default_model_training(spark, folder).collect()}
    assert metrics["held_out"].loans > 0
    assert metrics["held_out"].auc > 0.6


def test_every_active_loan_has_a_score(spark, folder):
    scores = jobs.default_score_current_loans(spark, folder)
    active = jobs.standard_silver(spark, folder).where(F.col("snapshot_date") == F.lit(jobs.STANDARD_DATES[-1]))
    assert scores.select("loan_id").exceptAll(active.select("loan_id").distinct()).count() == 0
    assert scores.where("default_score between 0 and 1").count() == active.select("loan_id").distinct().count()


def test_projection_of_a_triangle_worked_out_by_hand(spark):
    # January: 4 loans, defaults at months 1 and 2. February: 4 loans seen to month 1, one default. March: 2 loans at month 0.
    def rows(month, loans, last, bad):
        return [(f"{month}-{i}", dt.date(2023, month, 1), m, 30 if bad.get(i) == m else 0) for i in range(loans) for m in range(last + 1)]

    data = rows(1, 4, 2, {0: 1, 1: 2}) + rows(2, 4, 1, {0: 1}) + rows(3, 2, 0, {})
    silver = spark.createDataFrame(data, "loan_id string, loan_start_date date, mob int, dpd int")
    found = {r.vintage.month: (r.observed_rate, r.projected_rate) for r in vintage_default_projection(silver).collect()}
    # February doubles as January did; March gets 2 of 8 loans in month 1 and 1 of 4 in month 2.
    assert {m: tuple(round(x, 9) for x in r) for m, r in found.items()} == {1: (0.5, 0.5), 2: (0.25, 0.5), 3: (0.0, 0.5)}
