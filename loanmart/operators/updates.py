"""The update feed: de-duplication, latest versions, lateness and merging into the extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions.parse import iso_date
from loanmart.sources.extract import SOURCE_COLUMNS, UPDATE_COLUMNS

DAY_MICROS = 86_400_000_000
LATENESS_LIMIT_DAYS = 35


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id (redelivered copies of a message are identical)."""
    return updates.dropDuplicates(["update_id"])


def latest_versions(updates: DataFrame) -> DataFrame:
    """The latest delivered version of each (loan_id, snapshot_date text).

    Latest means greatest received_at, ties to the greatest update_id; only
    ISO-dated messages count. A single aggregation with a struct maximum:
    Spark keeps one candidate per key on each task before shuffling, so a
    loan restated many times never gathers all its versions in one place.
    """
    dated = updates.where(iso_date(F.col("snapshot_date")).isNotNull())
    payload = [c for c in SOURCE_COLUMNS if c not in ("loan_id", "snapshot_date")]
    best = dated.groupBy("loan_id", "snapshot_date").agg(
        F.max(F.struct("received_at", "update_id", *payload)).alias("v")
    )
    return best.select(
        F.col("v.update_id").alias("update_id"),
        F.col("v.received_at").alias("received_at"),
        "loan_id",
        *[F.col(f"v.{c}").alias(c) for c in SOURCE_COLUMNS if c not in ("loan_id", "snapshot_date")],
        "snapshot_date",
    ).select(*UPDATE_COLUMNS)


def snapshot_midnight_micros(snapshot_text: Column) -> Column:
    """Microseconds since the epoch at 00:00 UTC starting the snapshot date (NULL if not ISO)."""
    return F.unix_date(iso_date(snapshot_text)).cast("long") * F.lit(DAY_MICROS)


def lateness_micros(received_at: Column, snapshot_text: Column) -> Column:
    """How long after the snapshot's midnight (UTC) a message arrived, in microseconds.

    Computed on epoch values, so the session time zone does not matter.
    """
    return F.unix_micros(received_at) - snapshot_midnight_micros(snapshot_text)


def is_late(received_at: Column, snapshot_text: Column, limit_days: int = LATENESS_LIMIT_DAYS) -> Column:
    return lateness_micros(received_at, snapshot_text) > F.lit(limit_days * DAY_MICROS)


def late_updates(updates: DataFrame, limit_days: int = LATENESS_LIMIT_DAYS) -> DataFrame:
    """Messages that arrived more than ``limit_days`` days after their snapshot's midnight UTC."""
    late = distinct_messages(updates.where(is_late(F.col("received_at"), F.col("snapshot_date"), limit_days)))
    return late.select(
        "update_id",
        "loan_id",
        iso_date(F.col("snapshot_date")).alias("snapshot_date"),
        "received_at",
        F.floor(lateness_micros(F.col("received_at"), F.col("snapshot_date")) / F.lit(DAY_MICROS))
        .cast("int")
        .alias("days_late"),
    )


def merge_updates(extract: DataFrame, latest: DataFrame) -> DataFrame:
    """The extract with each updated (loan_id, snapshot_date text) replaced by its latest version.

    Extract rows of an updated pair are dropped (all copies) with an anti join
    and the update's eleven text columns are added once. Both sides are
    shuffled on the pair, which is not skewed.
    """
    keys = latest.select("loan_id", "snapshot_date")
    kept = extract.join(keys, ["loan_id", "snapshot_date"], "left_anti")
    return kept.select(*SOURCE_COLUMNS).unionByName(latest.select(*SOURCE_COLUMNS))


def updated_dates(latest: DataFrame) -> DataFrame:
    """The ISO snapshot dates that received an update."""
    return latest.select(iso_date(F.col("snapshot_date")).alias("snapshot_date")).distinct()
