"""The medallion jobs: bronze landing, silver typing, gold labelling and backfills.

A backfill of N months is three Spark writes, one per layer, each covering all
N snapshot dates, instead of 3 x N sequential jobs. Each layer reads the
previous layer's store with partition pruning, so the source extract is read
once per backfill.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanmart.functions.calendar import month_starts, parse_date_argument
from loanmart.functions.labels import label_definition_name
from loanmart.operators.gold import GOLD_COLUMNS, GOLD_DDL, label_rows, label_rows_for_definitions
from loanmart.operators.silver import SILVER_COLUMNS, SILVER_DDL, to_silver
from loanmart.sources.extract import SOURCE_COLUMNS, content_key
from loanmart.sources.stores import SnapshotStore

LAYERS = ("bronze", "silver", "gold")


class MedallionStores:
    """The three layer stores under one root folder.

    * bronze: the extract's text, one snapshot per date (Parquet by default,
      or headed CSV);
    * silver: typed rows with delinquency measures, Parquet;
    * gold: labels, Parquet, one sub-store per label definition
      (``label_def=30dpd_6mob/snapshot_date=...``), so building one
      definition never overwrites another.
    """

    def __init__(self, spark: SparkSession, root: str, bronze_format: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bronze = SnapshotStore(
            spark,
            f"{self.root}/bronze/lms_loan_daily",
            fmt=bronze_format,
            columns=SOURCE_COLUMNS,
            text_columns=True,
        )
        self.silver = SnapshotStore(
            spark, f"{self.root}/silver/loan_daily", columns=SILVER_COLUMNS, ddl=SILVER_DDL
        )
        self.gold = SnapshotStore(
            spark,
            f"{self.root}/gold/label_store",
            partition_cols=("label_def", "snapshot_date"),
            columns=GOLD_COLUMNS,
            ddl=GOLD_DDL,
        )

    def gold_for(self, dpd: int, mob: int) -> DataFrame:
        """The whole gold store of one label definition."""
        return self.gold.read().where(F.col("label_def") == label_definition_name(dpd, mob))


def _iso(day: dt.date) -> str:
    return day.isoformat()


# --------------------------------------------------------------------- layers
def land_bronze(
    extract: DataFrame, stores: MedallionStores, dates: Sequence[dt.date], run_id: str | None = None
):
    """Land the extract rows of ``dates`` in bronze, text unchanged.

    A row belongs to date D when its snapshot_date text is exactly D in ISO
    form; that is a plain string comparison, pushed down to the extract scan.
    NULL, ``M/D/YYYY`` and month-end texts match no requested month start.
    """
    texts = [_iso(d) for d in dates]
    rows = extract.where(F.col("snapshot_date").isin(texts))
    return stores.bronze.replace(rows, texts, run_id=run_id)


def build_silver(stores: MedallionStores, dates: Sequence[dt.date], run_id: str | None = None):
    """Type the bronze snapshots of ``dates`` and store them in silver."""
    texts = [_iso(d) for d in dates]
    bronze = stores.bronze.read_snapshots(texts, text_keys=False)
    return stores.silver.replace(to_silver(bronze), list(dates), run_id=run_id, rebalance=False)


def build_gold(
    stores: MedallionStores,
    dates: Sequence[dt.date],
    dpd: int,
    mob: int,
    run_id: str | None = None,
):
    """Label the silver snapshots of ``dates`` under (dpd, mob) into that definition's store."""
    silver = stores.silver.read_snapshots(list(dates))
    name = label_definition_name(dpd, mob)
    return stores.gold.replace(
        label_rows(silver, dpd, mob), [(name, d) for d in dates], run_id=run_id
    )


# ----------------------------------------------------------------- one date
def bronze_ingest(
    spark: SparkSession, extract: DataFrame, stores: MedallionStores, snapshot_date: str
) -> DataFrame:
    """Land one snapshot date; the argument is validated before anything is read.

    Returns the landed snapshot as stored.
    """
    day = parse_date_argument(snapshot_date)
    land_bronze(extract, stores, [day])
    return stores.bronze.read_snapshot(_iso(day))


def silver_snapshot(spark: SparkSession, stores: MedallionStores, snapshot_date: str) -> DataFrame:
    """Type one bronze snapshot into silver (the bronze snapshot must exist)."""
    day = parse_date_argument(snapshot_date)
    build_silver(stores, [day])
    return stores.silver.read_snapshot(day)


def gold_snapshot(
    spark: SparkSession, stores: MedallionStores, snapshot_date: str, dpd: int, mob: int
) -> DataFrame:
    """Label one silver snapshot into the (dpd, mob) gold store."""
    day = parse_date_argument(snapshot_date)
    build_gold(stores, [day], dpd, mob)
    return stores.gold.read_snapshot((label_definition_name(dpd, mob), day))


# ------------------------------------------------------------------- backfill
@dataclass
class BackfillResult:
    run_id: str
    resumed_steps: list[str]
    counts: DataFrame  # layer, snapshot_date, row_count


def _run_key(extract: DataFrame, start: dt.date, end: dt.date, dpd: int, mob: int) -> str:
    """Names a run by its arguments and what its extract holds."""
    return hashlib.sha1(f"{start}|{end}|{dpd}|{mob}|{content_key(extract)}".encode()).hexdigest()[:16]


def _layer_stores(stores: MedallionStores):
    return (("bronze", stores.bronze), ("silver", stores.silver), ("gold", stores.gold))


def _unfinished_run(stores: MedallionStores, run_key: str):
    """The latest run with these arguments if it never finished, with the layers it finished.

    A layer's write is finished once its load-log entries exist (they are
    appended after the data and the empty snapshots are in place); the run
    id in those entries is ``<run_key>/<run>``. No separate journal is kept.
    """
    logs = None
    for layer, store in _layer_stores(stores):
        entries = (
            store.load_log()
            .where(F.col("run_id").startswith(f"{run_key}/"))
            .groupBy("run_id")
            .agg(F.max("loaded_at").alias("at"))
            .withColumn("layer", F.lit(layer))
        )
        logs = entries if logs is None else logs.unionByName(entries)
    rows = logs.collect()
    if not rows:
        return None, set()
    latest_at = {}
    for r in rows:
        latest_at[r.run_id] = max(latest_at.get(r.run_id, r.at), r.at)
    latest = max(latest_at, key=latest_at.get)
    done = {r.layer for r in rows if r.run_id == latest}
    if done >= set(LAYERS):
        return None, set()
    return latest, done


def medallion_backfill(
    spark: SparkSession,
    extract: DataFrame,
    stores: MedallionStores,
    start: str,
    end: str,
    dpd: int = 30,
    mob: int = 6,
    resume: bool = True,
    stop_after: str | None = None,
) -> BackfillResult:
    """Build bronze, then silver, then gold for every month start from ``start``'s month to ``end``.

    Each layer is one write covering all dates; dates with no rows are stored
    empty. Progress is read from the stores' load logs: if an earlier run
    with the same arguments and the same, unchanged extract stopped part-way, this call redoes only the
    layers it had not finished (a layer interrupted mid-write is rewritten whole, which also
    replaces any snapshot it had half-replaced). A finished run is rebuilt
    from scratch, so running the backfill twice gives the same stores.

    ``stop_after`` ends the run after the named layer, leaving it unfinished
    (for staged operation, e.g. landing and typing now and labelling later).
    """
    first = parse_date_argument(start)
    last = parse_date_argument(end)
    dates = month_starts(first, last)
    run_key = _run_key(extract, first, last, dpd, mob)

    run_id, done = (None, set())
    if resume:
        run_id, done = _unfinished_run(stores, run_key)
    resumed = sorted(done)
    if run_id is None:
        run_id = f"{run_key}/{uuid.uuid4().hex}"

    steps = {
        "bronze": lambda: land_bronze(extract, stores, dates, run_id=run_id),
        "silver": lambda: build_silver(stores, dates, run_id=run_id),
        "gold": lambda: build_gold(stores, dates, dpd, mob, run_id=run_id),
    }
    for layer in LAYERS:
        if layer not in done:
            steps[layer]()
        if stop_after == layer:
            break

    return BackfillResult(run_id, resumed, layer_counts(stores, dates, dpd, mob))


def layer_counts(
    stores: MedallionStores, dates: Sequence[dt.date], dpd: int = 30, mob: int = 6
) -> DataFrame:
    """Rows per layer and snapshot date as the stores hold them now (0 for empty snapshots).

    Gold is counted in the (dpd, mob) definition's store. Counted from the
    stores themselves, partition-pruned to the dates, so the figures describe
    what a reader will see.
    """
    spark = stores.spark
    cal = spark.createDataFrame([(d,) for d in dates], "snapshot_date date")
    frames = []
    layers = (
        ("bronze", stores.bronze.read()),
        ("silver", stores.silver.read()),
        ("gold", stores.gold_for(dpd, mob)),
    )
    for layer, data in layers:
        if "snapshot_date" not in data.columns:
            continue
        day = F.col("snapshot_date")
        if isinstance(data.schema["snapshot_date"].dataType, T.StringType):
            day = F.col("snapshot_date").try_cast("date")
        counted = (
            data.select(day.alias("snapshot_date"))
            .where(F.col("snapshot_date").isin(list(dates)))
            .groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("row_count"))
        )
        frames.append(
            cal.join(counted, "snapshot_date", "left").select(
                F.lit(layer).alias("layer"),
                "snapshot_date",
                F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# --------------------------------------------------------- label definitions
def build_gold_per_definition(
    stores: MedallionStores,
    definitions: DataFrame,
    dates: Sequence[dt.date],
    run_id: str | None = None,
    target: MedallionStores | None = None,
) -> list:
    """Build every definition's gold store over ``dates`` in one pass over silver.

    Silver is read from ``stores``; the gold stores are written under
    ``target`` (default: ``stores``). Each definition writes only its own
    ``label_def=...`` sub-store. The (definition, date) pairs to replace come
    from the definitions table, which is small by nature; a definition that
    labels nothing still records empty snapshots.
    """
    target = target or stores
    silver = stores.silver.read_snapshots(list(dates))
    # Definitions that agree in threshold and month share one store, filled once.
    kinds = definitions.groupBy("dpd", "mob").agg(F.min("label_def_id").alias("label_def_id"))
    labelled = label_rows_for_definitions(silver, kinds)
    names = [
        label_definition_name(r.dpd, r.mob)
        for r in definitions.select("dpd", "mob").distinct().collect()
    ]
    keys = [(name, d) for name in sorted(set(names)) for d in dates]
    return target.gold.replace(labelled.drop("label_def_id"), keys, run_id=run_id)


def load_audit(stores: MedallionStores) -> DataFrame:
    """Every load-log entry of the three stores: layer, label_def (gold), snapshot date, rows, run, time."""
    frames = []
    for layer, store in _layer_stores(stores):
        log = store.load_log()
        day = F.regexp_extract("snapshot", r"snapshot_date=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
        label_def = F.regexp_extract("snapshot", r"label_def=([^/]+)", 1)
        frames.append(
            log.select(
                F.lit(layer).alias("layer"),
                F.when(label_def != "", label_def).alias("label_def"),
                day.try_cast("date").alias("snapshot_date"),
                "row_count",
                "run_id",
                "loaded_at",
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
