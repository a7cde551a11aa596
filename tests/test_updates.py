"""Merging the update feed into the stores (rows and messages are made up)."""

import datetime as dt

from pyspark.sql import functions as F

from loanmart.operators.updates import late_updates, latest_versions
from loanmart.plans import medallion
from loanmart.plans.jobs import apply_updates
from loanmart.plans.medallion import MedallionStores
from loanmart.session import workspace
from loanmart.sources.extract import SOURCE_COLUMNS, UPDATE_SCHEMA

D = dt.date
T = dt.datetime


def _row(loan, snap, inst="6", overdue="0.00"):
    return (loan, "CUS_0x1", "2023-01-01", "10", inst, "1000.00", "100.00", "100.00", overdue, "500.00", snap)


def _snapshot_rows(store, day):
    return sorted(tuple(r) for r in store.read().where(F.col("snapshot_date") == F.lit(day)).collect())


def test_updates_rewrite_only_touched_dates_and_rerun_is_stable(spark):
    extract = spark.createDataFrame(
        [_row("L1", "2023-06-01", "5"), _row("L1", "2023-07-01"), _row("L1", "2023-07-01"), _row("L2", "2023-07-01")],
        ", ".join(f"{c} string" for c in SOURCE_COLUMNS),
    )
    feed = spark.createDataFrame(
        [
            (1, T(2023, 7, 20), *_row("L1", "2023-07-01", overdue="100.00")),
            (2, T(2023, 7, 10), *_row("L1", "2023-07-01", overdue="999.00")),
            (3, T(2023, 7, 20), *_row("L3", "2023-07-01")),
            (4, T(2023, 7, 20), *_row("L4", "7/1/2023")),
        ],
        UPDATE_SCHEMA,
    )
    dates = [D(2023, 6, 1), D(2023, 7, 1)]
    stores = MedallionStores(spark, workspace(spark, "t-upd"))
    medallion.medallion_backfill(spark, extract, stores, "2023-06-01", "2023-07-01")
    june_before = _snapshot_rows(stores.silver, D(2023, 6, 1))
    touched = apply_updates(spark, stores, extract, feed, dates)
    assert touched == [D(2023, 7, 1)]
    assert _snapshot_rows(stores.silver, D(2023, 6, 1)) == june_before
    july = {r.loan_id: r for r in stores.silver.read().where(F.col("snapshot_date") == D(2023, 7, 1)).collect()}
    assert sorted(july) == ["L1", "L2", "L3"]  # both copies of L1 replaced by one latest version
    assert july["L1"].overdue_amt == 100.0 and july["L1"].dpd == 30
    after = _snapshot_rows(stores.silver, D(2023, 7, 1))
    apply_updates(spark, stores, extract, feed, dates)
    assert _snapshot_rows(stores.silver, D(2023, 7, 1)) == after
    labels = sorted((r.loan_id, r.label) for r in stores.gold_for(30, 6).collect())
    assert labels == [("L1", 1), ("L2", 0), ("L3", 0)]


def test_latest_version_ties_and_lateness(spark):
    feed = spark.createDataFrame(
        [
            (5, T(2023, 8, 1), *_row("L1", "2023-07-01", overdue="1.00")),
            (6, T(2023, 8, 1), *_row("L1", "2023-07-01", overdue="2.00")),
            (6, T(2023, 8, 1), *_row("L1", "2023-07-01", overdue="2.00")),
            (7, T(2023, 8, 5, 0, 0, 1), *_row("L2", "2023-07-01")),
            (8, T(2023, 8, 5), *_row("L3", "2023-07-01")),
        ],
        UPDATE_SCHEMA,
    )
    latest = {r.loan_id: r.update_id for r in latest_versions(feed).collect()}
    assert latest == {"L1": 6, "L2": 7, "L3": 8}  # equal arrival times: greatest update_id wins
    late = {r.update_id: r.days_late for r in late_updates(feed).collect()}
    assert late == {7: 35}  # more than 35 x 24 hours after midnight; exactly 35 days is on time
