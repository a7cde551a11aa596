import datetime as dt

import pytest

from loanmart.functions.calendar import month_starts, parse_date_argument
from loanmart.operators.requests import dispatch_requests, request_calendar

D = dt.date


def test_month_starts():
    assert len(month_starts(D(2023, 1, 1), D(2024, 12, 1))) == 24
    assert month_starts(D(2023, 1, 15), D(2023, 3, 20)) == [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)]
    assert month_starts(D(2023, 1, 15), D(2023, 1, 10)) == [D(2023, 1, 1)]
    assert month_starts(D(2023, 3, 1), D(2023, 1, 1)) == []


@pytest.mark.parametrize("bad", ["2023-13-01", "2024-02-30", "01/02/2024", "", " 2024-02-01", None, "2024-02-01 "])
def test_bad_date_arguments(bad):
    with pytest.raises(ValueError):
        parse_date_argument(bad)


def test_good_date_arguments():
    assert parse_date_argument("2023-7-1") == D(2023, 7, 1)
    assert parse_date_argument("2024-02-29") == D(2024, 2, 29)


def test_dispatch_and_calendar(spark):
    # Invented requests covering each validation rule.
    reqs = spark.createDataFrame(
        [
            (1, dt.datetime(2025, 1, 1), "backfill", "2023-01-15", "2023-03-20", 101),
            (2, dt.datetime(2025, 1, 2), "backfill", "2023-03-01", "2023-01-01", 101),
            (3, dt.datetime(2025, 1, 3), "backfill", "2023-13-01", "2024-01-01", 101),
            (4, dt.datetime(2025, 1, 4), "snapshot", "2023-7-1", None, None),
            (5, dt.datetime(2025, 1, 5), "snapshot", " 2024-02-01", None, None),
            (6, dt.datetime(2025, 1, 6), "backfill", "2023-01-01", "2023-02-01", 999),
            (7, dt.datetime(2025, 1, 7), "backfill", "2023-01-01", None, 101),
        ],
        "request_id long, requested_at timestamp, job string, start_date string, end_date string, label_def_id long",
    )
    defs = spark.createDataFrame([(101, 30, 6, "standard")], "label_def_id long, dpd int, mob int, note string")
    got = {r.request_id: r for r in dispatch_requests(reqs, defs).collect()}
    assert (got[1].status, got[1].first_date, got[1].n_dates, got[1].date_token) == ("ok", D(2023, 1, 1), 3, "2023_01_01")
    assert (got[2].status, got[2].n_dates) == ("ok", 0)
    assert got[3].status == "invalid_date" and got[3].first_date is None
    assert (got[4].status, got[4].first_date, got[4].n_dates) == ("ok", D(2023, 7, 1), 1)
    assert got[5].status == "invalid_date"
    assert got[6].status == "unknown_label_definition"
    assert got[7].status == "invalid_date"
    cal = sorted((r.request_id, r.snapshot_date) for r in request_calendar(reqs).collect())
    assert cal == [(1, D(2023, 1, 1)), (1, D(2023, 2, 1)), (1, D(2023, 3, 1)), (6, D(2023, 1, 1)), (6, D(2023, 2, 1))]
