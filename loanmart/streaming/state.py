"""Streaming state over the update feed: latest silver versions, labels, alerts and counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loanmart.functions.labels import default_flag, label_definition_name
from loanmart.functions.parse import iso_date
from loanmart.operators.gold import GOLD_COLUMNS
from loanmart.operators.silver import SILVER_COLUMNS, SILVER_DDL, to_silver
from loanmart.operators.updates import latest_versions

VERSION_COLUMNS = ["received_at", "update_id"]
VERSION_DDL = f"{SILVER_DDL}, received_at timestamp, update_id long"
LABEL_DDL = "loan_id string, Customer_ID string, label int, snapshot_date date, received_at timestamp, update_id long"


def _start(query_writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = query_writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


class SilverUpsert:
    """Keep a typed silver table of the latest version of each (loan, snapshot date).

    Each micro-batch appends its own latest versions, typed by the silver rules, so it
    costs its own rows only and never replaces what is stored. Readers take per key the
    version with the greatest (received_at, update_id): an older message never wins over a
    newer one in whatever order they arrive, and a batch written twice after a crash
    changes nothing.
    """

    def __init__(self, spark: SparkSession, versions_dir: str):
        self.spark, self.versions_dir = spark, versions_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        typed = to_silver(latest_versions(batch)).select(*SILVER_COLUMNS, *VERSION_COLUMNS)
        typed.write.mode("append").partitionBy("snapshot_date").parquet(self.versions_dir)

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        return _start(stream.writeStream.foreachBatch(self), checkpoint_dir, available_now)

    def latest(self) -> DataFrame:
        """The version that won for each key, with when it was received and its message."""
        stored = self.spark.read.schema(VERSION_DDL).parquet(self.versions_dir)
        payload = [c for c in SILVER_COLUMNS if c not in ("loan_id", "snapshot_date")]
        best = stored.groupBy("loan_id", "snapshot_date").agg(F.max(F.struct(*VERSION_COLUMNS, *payload)).alias("v"))
        return best.select("loan_id", "snapshot_date", "v.*").select(*SILVER_COLUMNS, *VERSION_COLUMNS)

    def compact_to(self, versions_dir: str) -> "SilverUpsert":
        """The same table with superseded versions left out, in a new folder; run it between two runs of the stream."""
        self.latest().write.partitionBy("snapshot_date").parquet(versions_dir)
        return SilverUpsert(self.spark, versions_dir)

    def read_silver(self) -> DataFrame:
        return self.latest().select(*SILVER_COLUMNS)


class LabelRefresh:
    """A store of default labels that follows the feed, one label per (loan, snapshot date).

    Each micro-batch writes the labels that its own latest versions give, and for a version
    off the labelling month on book an entry without a label, which removes an earlier one.
    Neither silver nor the stored labels are read for that. Readers take per key the entry
    with the greatest (received_at, update_id), so the order of messages and batches written
    twice after a crash change nothing. ``compact_to`` leaves superseded entries out.
    """

    def __init__(self, spark: SparkSession, labels_dir: str, dpd: int = 30, mob: int = 6):
        self.spark, self.labels_dir, self.dpd, self.mob = spark, labels_dir, dpd, mob

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        labelled = F.col("mob") == self.mob
        to_silver(latest_versions(batch)).select(
            "loan_id",
            F.when(labelled, F.col("Customer_ID")).alias("Customer_ID"),
            F.when(labelled, default_flag(F.col("dpd"), F.lit(self.dpd))).alias("label"),
            "snapshot_date",
            *VERSION_COLUMNS,
        ).write.mode("append").partitionBy("snapshot_date").parquet(self.labels_dir)

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        return _start(stream.writeStream.foreachBatch(self), checkpoint_dir, available_now)

    def latest(self) -> DataFrame:
        """The entry that won for each key, those without a label too."""
        stored = self.spark.read.schema(LABEL_DDL).parquet(self.labels_dir)
        best = stored.groupBy("loan_id", "snapshot_date").agg(F.max(F.struct(*VERSION_COLUMNS, "Customer_ID", "label")).alias("v"))
        return best.select("loan_id", "snapshot_date", "v.*")

    def compact_to(self, labels_dir: str) -> "LabelRefresh":
        """The same labels without superseded entries, in a new folder; run it between two runs of the stream."""
        self.latest().write.partitionBy("snapshot_date").parquet(labels_dir)
        return LabelRefresh(self.spark, labels_dir, self.dpd, self.mob)

    def read(self) -> DataFrame:
        """The labels as they stand, with the gold store's columns."""
        name = F.lit(label_definition_name(self.dpd, self.mob)).alias("label_def")
        return self.latest().where("label IS NOT NULL").select("*", name).select(*GOLD_COLUMNS)


class DpdAlerts:
    """One alert per loan: its first message (by received_at, then update_id) at or beyond the threshold.

    A streaming aggregation keyed by loan keeps the earliest qualifying
    message in Spark's state store, which is saved with the query's progress
    and survives restarts. Each trigger appends the loans whose alert changed
    to an alert log; an alert only ever moves to an earlier message, so the
    current alert of a loan is its earliest logged entry.
    """

    def __init__(self, alerts_dir: str, threshold: int = 30):
        self.alerts_dir = alerts_dir
        self.threshold = threshold

    def alerts(self, stream: DataFrame) -> DataFrame:
        typed = to_silver(stream)
        return (
            typed.where(F.col("dpd") >= self.threshold)
            .groupBy("loan_id")
            .agg(F.min(F.struct("received_at", "update_id", "snapshot_date", "dpd")).alias("first"))
        )

    def _log(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "loan_id",
            F.col("first.update_id").alias("update_id"),
            F.col("first.received_at").alias("received_at"),
            F.col("first.snapshot_date").alias("snapshot_date"),
            F.col("first.dpd").alias("dpd"),
        ).write.mode("append").parquet(self.alerts_dir)

    def start(self, stream: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        writer = self.alerts(stream).writeStream.outputMode("update").foreachBatch(self._log)
        return _start(writer, checkpoint_dir, available_now)

    def read(self, spark: SparkSession) -> DataFrame:
        log = spark.read.schema(
            "loan_id string, update_id bigint, received_at timestamp, snapshot_date date, dpd int"
        ).parquet(self.alerts_dir)
        return log.groupBy("loan_id").agg(
            F.min(F.struct("received_at", "update_id", "snapshot_date", "dpd")).alias("a")
        ).select(
            "loan_id",
            F.col("a.update_id").alias("update_id"),
            F.col("a.received_at").alias("received_at"),
            F.col("a.snapshot_date").alias("snapshot_date"),
            F.col("a.dpd").alias("dpd"),
        )


class DistinctCounts:
    """Running exact distinct counts per key, kept by Spark's streaming state.

    For each counted column a streaming de-duplication on (key, column)
    remembers what has been seen (state in the checkpoint folder, so
    redelivered copies are not counted again after a restart) and a streaming
    aggregation counts per key. Each trigger rewrites the small per-key result
    table in full (complete output mode). Each counted column's query keeps
    its progress in ``<checkpoint_dir>/<name>``, so one checkpoint folder
    belongs to one set of counts.
    """

    def __init__(self, out_dir: str, key: str):
        self.out_dir = out_dir
        self.key = key

    def _sink(self, name: str):
        target = f"{self.out_dir}/{name}"

        def write(batch: DataFrame, batch_id: int) -> None:
            batch.write.mode("overwrite").parquet(target)

        return write

    def start(
        self,
        keyed: DataFrame,
        counted: str,
        name: str,
        checkpoint_dir: str,
        extra_aggs: tuple = (),
        available_now: bool = True,
    ) -> StreamingQuery:
        dedup = keyed.dropDuplicates([self.key, counted])
        counts = dedup.groupBy(self.key).agg(F.count(F.lit(1)).alias(name), *extra_aggs)
        writer = counts.writeStream.outputMode("complete").foreachBatch(self._sink(name))
        return _start(writer, f"{checkpoint_dir}/{name}", available_now)

    def read(self, spark: SparkSession, names: list[str]) -> DataFrame:
        out = None
        for name in names:
            part = spark.read.parquet(f"{self.out_dir}/{name}")
            out = part if out is None else out.join(part, self.key, "full")
        return out


def hourly_keyed(stream: DataFrame) -> DataFrame:
    """Messages keyed by the UTC hour of arrival (epoch-aligned, independent of the session time zone)."""
    return stream.select(
        F.window("received_at", "1 hour").start.alias("window_start"), "update_id", "loan_id", "received_at"
    )


def snapshot_keyed(stream: DataFrame) -> DataFrame:
    """ISO-dated messages keyed by their snapshot date."""
    return stream.select(
        iso_date(F.col("snapshot_date")).alias("snapshot_date"), "update_id", "loan_id", "received_at"
    ).where(F.col("snapshot_date").isNotNull())
