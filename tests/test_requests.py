"""Ordered execution of run requests and the command-line job's argument checks (inputs made up)."""

import datetime as dt

import pytest

from loanmart.plans.medallion import MedallionStores
from loanmart.plans.requests import execute_requests
from loanmart.plans.single_snapshot import parse_args
from loanmart.session import workspace
from loanmart.sources.extract import SOURCE_COLUMNS

D = dt.date
T = dt.datetime


def _row(loan, snap, inst, overdue="0.00"):
    return (loan, "CUS_0x1", "2023-01-01", "10", inst, "1000.00", "100.00", "100.00", overdue, "500.00", snap)


def test_requests_run_in_order_and_invalid_ones_write_nothing(spark):
    extract = spark.createDataFrame(
        [_row("L1", "2023-01-01", "0"), _row("L1", "2023-02-01", "1", "100.00"), _row("L2", "2023-02-01", "1")],
        ", ".join(f"{c} string" for c in SOURCE_COLUMNS),
    )
    requests = spark.createDataFrame(
        [
            (10, T(2025, 1, 2), "backfill", "2023-01-20", "2023-02-01", 1),
            (11, T(2025, 1, 1), "snapshot", "2023-02-01", None, None),
            (12, T(2025, 1, 3), "backfill", "2023-02-01", "2023-02-28", None),
            (13, T(2025, 1, 4), "backfill", "2023-13-01", "2023-02-01", 1),
            (14, T(2025, 1, 5), "backfill", "2023-01-01", "2023-02-01", 99),
        ],
        "request_id long, requested_at timestamp, job string, start_date string, end_date string, label_def_id long",
    )
    defs = spark.createDataFrame([(1, 30, 1, "at month one")], "label_def_id long, dpd int, mob int, note string")
    stores = MedallionStores(spark, workspace(spark, "t-req"))
    got = sorted(tuple(r) for r in execute_requests(spark, extract, stores, requests, defs).collect())
    assert got == [
        (10, D(2023, 1, 1), 1, 1, 0),
        (10, D(2023, 2, 1), 2, 2, 2),
        (11, D(2023, 2, 1), 2, None, None),
        (12, D(2023, 2, 1), 2, 2, None),
    ]
    labels = sorted((r.loan_id, r.label) for r in stores.gold_for(30, 1).collect())
    assert labels == [("L1", 1), ("L2", 0)]


@pytest.mark.parametrize("bad", ["2023-13-01", "01/02/2024", " 2024-02-01"])
def test_cli_rejects_bad_dates_before_starting(bad, capsys):
    with pytest.raises(SystemExit):
        parse_args(["--snapshotdate", bad, "--source", "x", "--store", "y"])


def test_cli_accepts_any_calendar_date():
    args = parse_args(["--snapshotdate", "2023-03-31", "--source", "x", "--store", "y"])
    assert args.snapshotdate == "2023-03-31" and args.bronze_format == "parquet"
