"""Default labels over two times: the snapshot they describe and the moment they became known."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.gold import GOLD_COLUMNS, GOLD_DDL, label_rows
from loanmart.operators.silver import to_silver
from loanmart.sources.extract import SOURCE_COLUMNS

HISTORY_DDL = f"{GOLD_DDL}, known_from timestamp, known_until timestamp"


def label_history(extract: DataFrame, feed: DataFrame, dates: Sequence[dt.date], dpd: int, mob: int) -> DataFrame:
    """Every label a snapshot of ``dates`` ever had, with known_from and known_until.

    The extract counts as known from the beginning (known_from is NULL). A message replaces what
    was known of its loan and date from received_at on; of messages received at the same
    time, the greatest update_id counts. A version that isn't at ``mob`` has no label
    but still ends the one before it. Only the feed's versions are put in order; the extract
    merely learns when its rows were first replaced.
    """
    texts, pair = [d.isoformat() for d in dates], ["loan_id", "snapshot_date"]
    values = [c for c in SOURCE_COLUMNS if c not in pair]
    messages = feed.where(F.col("snapshot_date").isin(texts)).groupBy(*pair, "received_at").agg(
        F.max(F.struct("update_id", *values)).alias("version")
    )
    until = F.lead("received_at").over(Window.partitionBy(*pair).orderBy("received_at"))
    versions = messages.select(*pair, "version.*", F.col("received_at").alias("known_from"), until.alias("known_until"))
    replaced = messages.groupBy(*pair).agg(F.min("received_at").alias("known_until"))
    first = extract.where(F.col("snapshot_date").isin(texts)).select(*SOURCE_COLUMNS).join(replaced, pair, "left")
    known = first.withColumn("known_from", F.lit(None).cast("timestamp")).unionByName(versions.drop("update_id"))
    return label_rows(to_silver(known), dpd, mob, "known_from", "known_until")


def labels_known_at(history: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The gold rows as they stood at each moment (UTC), with the moment as ``as_of``."""
    times = F.array(*[F.timestamp_micros(F.lit(round(m.timestamp() * 1_000_000))) for m in moments])
    stood = lambda moment: F.coalesce(F.col("known_from") <= moment, F.lit(True)) & F.coalesce(F.col("known_until") > moment, F.lit(True))
    return history.select(F.explode(F.filter(times, stood)).alias("as_of"), *GOLD_COLUMNS)
