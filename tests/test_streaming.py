"""Streaming jobs on small message files written by the test (all messages are made up)."""

import datetime as dt

import pytest

from loanmart.operators.portfolio import roll_rate_matrix
from loanmart.session import workspace
from loanmart.sources.extract import UPDATE_SCHEMA
from loanmart.streaming import (
    OverdueSnapshots,
)

T = dt.datetime


def _msg(uid, at, loan, snap, overdue="0.00", due="100.00", inst="6"):
    return (uid, at, loan, "CUS_0x1", "2023-01-01", "10", inst, "1000.00", due, "100.00", overdue, "900.00", snap)


def _land(spark, batches):
    """Write each batch as its own file, in order, into a new landing folder."""
    landing = workspace(spark, "t-landing")
    for rows in batches:
        spark.createDataFrame(rows, UPDATE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
    return landing


BATCHES = [
    [_msg(1, T(2023, 7, 2), "L1", "2023-07-01"), _msg(2, T(2023, 7, 3), "L2", "2023-07-01")],
    [_msg(1, T(2023, 7, 2), "L1", "2023-07-01"), _msg(3, T(2023, 9, 1), "L1", "2023-07-01", overdue="100.00")],
    [_msg(4, T(2023, 7, 5), "L3", "7/1/2023"), _msg(5, T(2023, 7, 2, 12), "L1", "2023-07-01", overdue="300.00")],
    [_msg(2, T(2023, 7, 3), "L2", "2023-07-01"), _msg(6, T(2023, 7, 4), "L2", "2023-07-01", inst="7")],
]


class _FailAfter:
    def __init__(self, sink, batch):
        self.sink, self.batch = sink, batch

    def __call__(self, df, batch_id):
        self.sink(df, batch_id)
        if batch_id == self.batch:
            raise RuntimeError("stopped for the test")


def test_overdue_alerts_of_a_quiet_feed(spark):
    overdue = OverdueSnapshots(spark.createDataFrame([("L1",)], "loan_id string"), dt.date(2023, 7, 1), workspace(spark, "t-od"))
    overdue.check(T(2023, 8, 5, 0, 0, 1, tzinfo=dt.timezone.utc))
    assert [r.loan_id for r in overdue.read().collect()] == ["L1"]
