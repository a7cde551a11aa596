"""Alerts for running loans whose next monthly snapshot doesn't arrive in time."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ARRIVAL_DDL = "loan_id string, received_at timestamp"
ALERT_DDL = "loan_id string, snapshot_date date, deadline timestamp"
RAISED_DDL = "deadline timestamp"
GRACE_DAYS = 35


def running_loans(silver: DataFrame) -> DataFrame:
    """Loans of a silver snapshot that still have installments to come."""
    return silver.where("mob < tenure").select("loan_id").distinct()


class OverdueSnapshots:
    """One alert for each watched loan without a message for ``due`` by the deadline.

    The deadline lies ``grace_days`` after the due date's midnight UTC. Every micro-batch
    stores when the loans' snapshots came; the first one that holds a message received after
    the deadline raises the alerts, in one pass over the watched loans. :meth:`check` raises
    them by the clock when the feed has gone quiet.

    A loan's alert is stored once: a batch run again after a crash adds only those that are
    missing. Only the time at which a message was received counts, so an alert is withdrawn
    when a message that had come in time is read after all. ``watched`` holds a loan_id column;
    messages of other loans raise nothing. One object and folder follow one due date.
    """

    def __init__(self, watched: DataFrame, due: dt.date, folder: str, grace_days: int = GRACE_DAYS):
        self.spark, self.watched, self.due = watched.sparkSession, watched.select("loan_id").distinct(), due
        self.closes = dt.datetime.combine(due, dt.time(), dt.timezone.utc) + dt.timedelta(days=grace_days)
        self.deadline = F.timestamp_seconds(F.lit(int(self.closes.timestamp())))
        self.arrivals_dir, self.alerts_dir, self.raised_dir = f"{folder}/arrivals", f"{folder}/alerts", f"{folder}/raised"

    def _stored(self, path: str, ddl: str) -> DataFrame:
        try:
            return self.spark.read.schema(ddl).parquet(path)
        except AnalysisException:
            return self.spark.createDataFrame([], ddl)  # nothing was stored yet

    def _raise(self) -> None:
        """Store the alerts that are due and not stored yet, then that all of them are."""
        in_time = self._stored(self.arrivals_dir, ARRIVAL_DDL).where(F.col("received_at") <= self.deadline)
        missing = self.watched.join(in_time, "loan_id", "left_anti")
        new = missing.join(self._stored(self.alerts_dir, ALERT_DDL), "loan_id", "left_anti")
        new.select("loan_id", F.lit(self.due).alias("snapshot_date"), self.deadline.alias("deadline")).write.mode("append").parquet(
            self.alerts_dir
        )
        self.spark.range(1).select(self.deadline.alias("deadline")).write.mode("append").parquet(self.raised_dir)

    def _is_raised(self) -> bool:
        return not self._stored(self.raised_dir, RAISED_DDL).isEmpty()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        came = batch.where(F.col("snapshot_date") == self.due.isoformat())
        came.groupBy("loan_id").agg(F.min("received_at").alias("received_at")).write.mode("append").parquet(self.arrivals_dir)
        if not self._is_raised() and not batch.where(F.col("received_at") > self.deadline).isEmpty():
            self._raise()

    def check(self, now: dt.datetime) -> None:
        """Raise the alerts if the deadline has passed at ``now`` (with its time zone) and no message has told so."""
        if now > self.closes and not self._is_raised():
            self._raise()

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        writer = stream.writeStream.foreachBatch(self).option("checkpointLocation", checkpoint_dir)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def read(self) -> DataFrame:
        """The alerts that stand, with when the snapshot came after all (NULL: not yet)."""
        first = self._stored(self.arrivals_dir, ARRIVAL_DDL).groupBy("loan_id").agg(F.min("received_at").alias("arrived_at"))
        alerts = self._stored(self.alerts_dir, ALERT_DDL).join(first, "loan_id", "left")
        return alerts.where(F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("deadline")))
