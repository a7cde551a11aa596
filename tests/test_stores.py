"""Snapshot store and backfill behaviour on small tables built here."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanmart.plans import medallion
from loanmart.plans.medallion import MedallionStores
from loanmart.session import workspace
from loanmart.sources.extract import SOURCE_COLUMNS
from loanmart.sources.stores import SnapshotNotFound, SnapshotStore

D = dt.date
COLS = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)


def _row(loan, snap, inst="6", overdue="0", cust="CUS_0x0000001"):
    return (loan, cust, "2023-01-01", "10", inst, "1000.00", "100.00", "100.00", overdue, "500.00", snap)


def _extract(spark, rows):
    return spark.createDataFrame(rows, COLS)


def test_replace_only_requested_snapshot(spark):
    store = SnapshotStore(spark, workspace(spark, "t-store"), columns=["k", "snapshot_date"])
    df = spark.createDataFrame([("a", D(2023, 1, 1)), ("b", D(2023, 2, 1))], "k string, snapshot_date date")
    counts = store.replace(df, [D(2023, 1, 1), D(2023, 2, 1)])
    assert [n for _, n in counts] == [1, 1]
    store.replace(spark.createDataFrame([("c", D(2023, 1, 1))], "k string, snapshot_date date"), [D(2023, 1, 1)])
    assert sorted((r.k, r.snapshot_date) for r in store.read().collect()) == [("b", D(2023, 2, 1)), ("c", D(2023, 1, 1))]
    # A re-run that finds no rows empties the snapshot instead of leaving stale rows.
    store.replace(spark.createDataFrame([], "k string, snapshot_date date"), [D(2023, 2, 1)])
    assert store.read_snapshot(D(2023, 2, 1)).count() == 0
    assert [r.k for r in store.read().collect()] == ["c"]
    with pytest.raises(SnapshotNotFound):
        store.read_snapshot(D(2029, 1, 1))
    with pytest.raises(SnapshotNotFound):
        store.read_snapshots([D(2029, 1, 1)])


def test_bronze_keeps_text_and_repeats(spark):
    # Invented rows: a leading-zero key, a lower-case padded borrower, a repeated row.
    rows = [
        _row("000123456", "2023-01-01", cust=" cus_0xabc;CUS_0xdef "),
        _row("LN1", "2023-01-01"),
        _row("LN1", "2023-01-01"),
        _row("LN2", "1/1/2023"),
        _row("LN3", "2022-12-31"),
        _row("LN4", None),
    ]
    for fmt in ("parquet", "csv"):
        stores = MedallionStores(spark, workspace(spark, f"t-bronze-{fmt}"), bronze_format=fmt)
        landed = medallion.bronze_ingest(spark, _extract(spark, rows), stores, "2023-01-01")
        assert landed.columns == SOURCE_COLUMNS
        got = sorted(tuple(r) for r in landed.collect())
        assert got == sorted(rows[:3]), fmt


def test_csv_round_trip_exact(spark):
    # Invented awkward text: quotes, commas, padding, NaN, n/a, an empty string and NULLs.
    rows = [
        ("007", 'q"x', "2023-01-01", "n/a", "6.0", " 1,000.00 ", "NaN", "", None, "  ", "2023-01-01"),
        ("008", None, None, None, None, None, None, None, None, None, "2023-01-01"),
    ]
    stores = MedallionStores(spark, workspace(spark, "t-csv"), bronze_format="csv")
    medallion.land_bronze(_extract(spark, rows), stores, [D(2023, 1, 1)])
    assert sorted(tuple(r) for r in stores.bronze.read().collect()) == sorted(rows)


def test_backfill_equals_single_dates_and_reruns(spark):
    rows = [_row("L1", "2023-01-01", inst="0"), _row("L1", "2023-02-01", inst="6", overdue="100.00"),
            _row("L2", "2023-02-01", inst="6"), _row("L2", "2023-02-01", inst="6")]
    ext = _extract(spark, rows)
    a = MedallionStores(spark, workspace(spark, "t-bf"))
    medallion.medallion_backfill(spark, ext, a, "2023-01-15", "2023-03-01")
    b = MedallionStores(spark, workspace(spark, "t-one"))
    for day in ("2023-01-01", "2023-02-01", "2023-03-01"):
        medallion.bronze_ingest(spark, ext, b, day)
        medallion.silver_snapshot(spark, b, day)
        medallion.gold_snapshot(spark, b, day, 30, 6)
    key = lambda df: sorted(tuple(r) for r in df.collect())
    assert key(a.gold_for(30, 6)) == key(b.gold_for(30, 6))
    assert key(a.silver.read()) == key(b.silver.read())
    assert len(key(a.gold_for(30, 6))) == 3
    before = key(a.silver.read())
    medallion.medallion_backfill(spark, ext, a, "2023-01-15", "2023-03-01")
    assert key(a.silver.read()) == before
    counts = {(r.layer, r.snapshot_date): r.row_count for r in medallion.layer_counts(a, medallion.month_starts(D(2023, 1, 1), D(2023, 3, 1))).collect()}
    assert counts[("bronze", D(2023, 3, 1))] == 0 and counts[("gold", D(2023, 2, 1))] == 3


def test_restart_redoes_unfinished_layers(spark):
    rows = [_row("L1", "2023-02-01", inst="6", overdue="100.00")]
    ext = _extract(spark, rows)
    stores = MedallionStores(spark, workspace(spark, "t-restart"))
    medallion.medallion_backfill(spark, ext, stores, "2023-01-01", "2023-02-01", stop_after="bronze")
    result = medallion.medallion_backfill(spark, ext, stores, "2023-01-01", "2023-02-01")
    assert result.resumed_steps == ["bronze"]
    assert stores.gold_for(30, 6).count() == 1
    fresh = medallion.medallion_backfill(spark, ext, stores, "2023-01-01", "2023-02-01")
    assert fresh.resumed_steps == []


def test_malformed_date_fails_before_reading(spark):
    stores = MedallionStores(spark, workspace(spark, "t-bad"))
    broken = spark.createDataFrame([("x",)], "loan_id string").withColumn("snapshot_date", F.lit(None).cast("string"))
    with pytest.raises(ValueError):
        medallion.bronze_ingest(spark, broken, stores, "2023-13-01")
    with pytest.raises(SnapshotNotFound):
        medallion.silver_snapshot(spark, stores, "2023-01-01")


def test_many_snapshots_are_counted_from_the_store(spark):
    store = SnapshotStore(spark, workspace(spark, "t-many"), columns=["k", "snapshot_date"])
    df = spark.createDataFrame(
        [("a", D(2023, 1, 1)), ("b", D(2023, 1, 1)), ("c", D(2023, 2, 1))], "k string, snapshot_date date"
    )
    counts = store.replace(df, [D(2023, 1, 1), D(2023, 2, 1), D(2023, 3, 1)])
    assert [n for _, n in counts] == [2, 1, 0]


def test_changed_rows_in_memory_are_not_resumed(spark):
    stores = MedallionStores(spark, workspace(spark, "t-memory"))
    old, new = _extract(spark, [_row("L1", "2023-02-01")]), _extract(spark, [_row("L2", "2023-02-01")])
    medallion.medallion_backfill(spark, old, stores, "2023-01-01", "2023-02-01", stop_after="bronze")
    assert medallion.medallion_backfill(spark, new, stores, "2023-01-01", "2023-02-01").resumed_steps == []
    assert [r.loan_id for r in stores.bronze.read().collect()] == ["L2"]


def test_a_write_reads_its_input_in_small_parts(spark):
    source = workspace(spark, "t-parts")
    rows = spark.range(24).select(F.col("id").cast("string").alias("k"), F.lit(D(2023, 1, 1)).alias("snapshot_date"))
    rows.repartition(24, "k").write.option("maxRecordsPerFile", 1).parquet(source)
    store = SnapshotStore(spark, workspace(spark, "t-parts-store"), columns=["k", "snapshot_date"])
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    # Each file counts as 16 MB, so that a task may read no second one.
    settings = {"spark.sql.files.openCostInBytes": "16m", "spark.sql.files.minPartitionNum": "1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        store.replace(spark.read.parquet(source), [D(2023, 1, 1)], rebalance=False)
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert len(store.read().inputFiles()) == 24
    assert store.read().count() == 24
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == limit
