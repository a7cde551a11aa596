"""Erase borrowers who have left the books from the layer stores."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.functions.names import borrower_name, borrower_names
from loanmart.plans.medallion import MedallionStores
from loanmart.sources.stores import SnapshotStore

# Bronze tells who is retired, so it is rewritten last.
LAYERS = ["gold", "silver", "bronze"]


def retired_borrowers(bronze: DataFrame, since: dt.date) -> DataFrame:
    """Borrowers (``name``) whom no bronze row dated ``since`` or later names."""
    named = bronze.select("snapshot_date", F.explode(borrower_names(F.col("Customer_ID"))).alias("name"))
    return named.groupBy("name").agg(F.max("snapshot_date").alias("last")).where(F.col("last") < since.isoformat()).select("name")


def shortened_ids(rows: DataFrame, retired: DataFrame) -> DataFrame:
    """Every Customer_ID that names a retired borrower, and what is left of it (``kept``).

    The other parts keep their text and order. NULL is left when they name nobody.
    """
    parts = rows.select("Customer_ID").distinct().select("Customer_ID", F.posexplode(F.split("Customer_ID", ";")).alias("pos", "part"))
    known = parts.withColumn("name", borrower_name(F.col("part"))).join(retired.withColumn("gone", F.lit(True)), "name", "left")
    stays = F.col("gone").isNull()
    left = F.array_sort(F.collect_list(F.when(stays, F.struct("pos", "part"))))
    return (
        known.groupBy("Customer_ID")
        .agg(left.alias("left"), F.bool_or(stays & (F.col("name") != "")).alias("named"), F.bool_or(~stays).alias("changed"))
        .where("changed")
        .select("Customer_ID", F.when(F.col("named"), F.array_join("left.part", ";")).alias("kept"))
    )


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def without_names(store: SnapshotStore, retired: DataFrame) -> DataFrame:
    """All rows of the snapshots that name retired borrowers, without the names."""
    rows = store.read()
    ids = shortened_ids(rows, retired)
    touched = rows.join(ids, "Customer_ID", "left_semi").select(*store.partition_cols).distinct()
    # One row per snapshot at most, so the rows needn't be moved to meet them.
    cleaned = rows.join(F.broadcast(touched), store.partition_cols, "left_semi").join(
        ids.withColumn("changed", F.lit(True)), "Customer_ID", "left"
    )
    new_id = F.when(F.col("changed"), F.col("kept")).otherwise(F.col("Customer_ID"))
    return cleaned.withColumn("Customer_ID", new_id).select(*rows.columns)


def _copy_without(store: SnapshotStore, retired: DataFrame, folder: str) -> DataFrame:
    """Copy the snapshots that name retired borrowers, without the names; return the copied snapshots' keys."""
    copy = f"{folder}/rows-{uuid.uuid4().hex[:12]}"
    without_names(store, retired).write.parquet(copy)
    return store.spark.read.parquet(copy).select(*store.partition_cols).distinct().withColumn("copy", F.lit(copy))


def _erase(store: SnapshotStore, retired: DataFrame, folder: str) -> None:
    """Rewrite the snapshots of ``store`` that name retired borrowers, by way of a finished copy in ``folder``."""
    spark = store.spark
    if _written(spark, f"{folder}/done") is not None:
        return
    if _written(spark, f"{folder}/keys") is None:
        # One file, written once the copy is whole.
        _copy_without(store, retired, folder).coalesce(1).write.mode("append").parquet(f"{folder}/keys")
    keys = spark.read.parquet(f"{folder}/keys")
    touched = keys.collect()
    if touched:
        # The copy is read in large pieces, each of which adds one file to a snapshot.
        store.replace(spark.read.parquet(touched[0]["copy"]), [tuple(key)[:-1] for key in touched], rebalance=False)
    keys.limit(0).coalesce(1).write.mode("append").parquet(f"{folder}/done")


def erase_retired_borrowers(stores: MedallionStores, since: dt.date, progress_dir: str) -> None:
    """Take borrowers whom no bronze row since ``since`` names out of bronze, silver and gold.

    Rows, amounts and labels stay; only snapshots that name such a borrower are rewritten.
    Each layer's new snapshots are first written whole to ``progress_dir``, already without
    the names, so a run that stopped at any point is finished by running it again with the
    same folder. A later run takes a new folder, and finds nothing unless more borrowers left.
    """
    retired = retired_borrowers(stores.bronze.read(), since)
    for layer in LAYERS:
        _erase(getattr(stores, layer), retired, f"{progress_dir}/{layer}")


def rows_per_customer(stores: MedallionStores) -> DataFrame:
    """Rows per layer, snapshot date and exact Customer_ID text, NULL counted as a value of its own."""
    layers = [
        getattr(stores, layer).read().select(F.lit(layer).alias("layer"), F.col("snapshot_date").cast("date"), "Customer_ID")
        for layer in reversed(LAYERS)
    ]
    every = layers[0].unionByName(layers[1]).unionByName(layers[2])
    return every.groupBy("layer", "snapshot_date", "Customer_ID").agg(F.count(F.lit(1)).alias("rows"))
