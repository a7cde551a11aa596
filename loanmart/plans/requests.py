"""Carry out requested runs against shared stores."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.functions.calendar import month_start_sequence
from loanmart.functions.labels import label_definition_name
from loanmart.operators.gold import label_rows_for_definitions
from loanmart.operators.requests import dispatch_requests
from loanmart.plans import medallion
from loanmart.plans.medallion import MedallionStores


def execute_requests(
    spark: SparkSession,
    extract: DataFrame,
    stores: MedallionStores,
    requests: DataFrame,
    definitions: DataFrame,
) -> DataFrame:
    """Run every valid request and report rows per request and date.

    All requests are validated first, before any loan data is read; invalid ones write
    nothing. A 'snapshot' request lands its date in bronze only. A 'backfill' request
    lands and types every month start it covers and, with a label definition, labels
    them into that definition's gold store.

    The extract is the same for all requests, so a later one would replace a date by
    the same rows. Each distinct date is therefore landed and typed once, and each
    definition and date labelled once: three writes, however many requests there are.
    """
    plan = dispatch_requests(requests, definitions).where(F.col("status") == "ok")
    typed = F.col("job") == "backfill"
    days = F.when(typed, month_start_sequence(F.col("first_date"), F.col("last_date"))).otherwise(F.array("first_date"))
    runs = (
        plan.select("request_id", "label_def_id", typed.alias("typed"), F.explode(days).alias("snapshot_date"))
        .join(definitions.select("label_def_id", "dpd", "mob"), "label_def_id", "left")
    )
    # The distinct snapshots to write, each a folder of a store.
    wanted = runs.select("snapshot_date", "typed", "dpd", "mob").distinct().collect()
    landed = sorted({k.snapshot_date for k in wanted})
    to_type = sorted({k.snapshot_date for k in wanted if k.typed})
    to_label = sorted({(k.dpd, k.mob, k.snapshot_date) for k in wanted if k.typed and k.dpd is not None})

    bronze = [(dt.date.fromisoformat(k[0]), n) for k, n in medallion.land_bronze(extract, stores, landed)]
    silver = [(k[0], n) for k, n in medallion.build_silver(stores, to_type)] if to_type else []
    gold = []
    if to_label:
        kinds = spark.createDataFrame(sorted({k[:2] for k in to_label}), "dpd int, mob int").withColumn("label_def_id", F.lit(0))
        labelled = label_rows_for_definitions(stores.silver.read_snapshots(sorted({k[2] for k in to_label})), kinds)
        keys = [(label_definition_name(dpd, mob), day) for dpd, mob, day in to_label]
        written = stores.gold.replace(labelled.drop("label_def_id"), keys)
        gold = [(*key, n) for key, (_, n) in zip(to_label, written)]

    per_date = "snapshot_date date, {}_rows long"
    return (
        runs.join(spark.createDataFrame(bronze, per_date.format("bronze")), "snapshot_date")
        .join(spark.createDataFrame(silver, per_date.format("silver")), "snapshot_date", "left")
        .join(spark.createDataFrame(gold, "dpd int, mob int, " + per_date.format("gold")), ["dpd", "mob", "snapshot_date"], "left")
        .select(
            F.col("request_id").cast("long").alias("request_id"), "snapshot_date", "bronze_rows",
            F.when(F.col("typed"), F.col("silver_rows")).alias("silver_rows"),
            F.when(F.col("typed"), F.col("gold_rows")).alias("gold_rows"),
        )
    )
