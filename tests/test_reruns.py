"""A re-run that finds no rows for a date empties the date in every layer."""

import datetime as dt

from pyspark.sql import functions as F

from loanmart.functions.calendar import parse_date_argument
from loanmart.plans import jobs
from loanmart.plans.medallion import MedallionStores, build_gold_per_definition, medallion_backfill
from loanmart.sources import read_extract

from compare import data_dir

import pytest


def test_lost_date_becomes_empty_in_all_layers(spark, tmp_path):
    whole = read_extract(spark, f"{data_dir('sf0.001')}/lms_loan_daily.parquet")
    stores = MedallionStores(spark, str(tmp_path / "stores"))
    counts = {}
    for run, rows in enumerate((whole, whole.where("snapshot_date <> '2023-07-01'"))):
        rows.write.parquet(str(tmp_path / f"extract{run}"))
        source = read_extract(spark, str(tmp_path / f"extract{run}"))
        found = medallion_backfill(spark, source, stores, "2023-06-01", "2023-08-01").counts.collect()
        counts[run] = {(r.layer, r.snapshot_date): r.row_count for r in found}
    lost = dt.date(2023, 7, 1)
    assert all(counts[0][layer, lost] > 0 and counts[1][layer, lost] == 0 for layer in ("bronze", "silver"))
    assert counts[1]["gold", lost] == 0
    kept = {k: n for k, n in counts[0].items() if k[1] != lost}
    assert kept == {k: n for k, n in counts[1].items() if k[1] != lost}


@pytest.mark.parametrize("stopped", ["bronze", "silver"])
def test_a_stopped_run_is_not_resumed_with_another_extract(spark, tmp_path, stopped):
    rows = read_extract(spark, f"{data_dir('sf0.001')}/lms_loan_daily.parquet").where("snapshot_date like '2023-0%'")
    path, window = str(tmp_path / "extract"), ("2023-07-01", "2023-08-01")
    rows.write.parquet(path)
    stores = [MedallionStores(spark, str(tmp_path / name)) for name in ("resumed", "fresh")]
    medallion_backfill(spark, read_extract(spark, path), stores[0], *window, stop_after=stopped)
    assert medallion_backfill(spark, read_extract(spark, path), stores[0], *window, stop_after=stopped).resumed_steps
    rows.where("snapshot_date <> '2023-07-01'").write.mode("overwrite").parquet(path)
    spark.catalog.refreshByPath(path)
    for store in stores:
        assert not medallion_backfill(spark, read_extract(spark, path), store, *window).resumed_steps
    for read in (lambda s: s.bronze.read(), lambda s: s.silver.read(), lambda s: s.gold_for(30, 6)):
        resumed, fresh = (sorted(map(str, read(s).collect())) for s in stores)
        assert resumed == fresh


def test_definitions_that_agree_fill_their_store_once(spark, tmp_path):
    stores = jobs.standard_stores(spark, data_dir("sf0.001"))
    twins = spark.createDataFrame([(1, 30, 6), (2, 30, 6)], "label_def_id long, dpd int, mob int")
    target = MedallionStores(spark, str(tmp_path))
    build_gold_per_definition(stores, twins, jobs.STANDARD_DATES, target=target)
    assert target.gold.read().count() == stores.gold_for(30, 6).count() > 0


def test_dates_with_a_newline_are_refused(spark):
    with pytest.raises(ValueError):
        parse_date_argument("2023-01-01\n")
    from loanmart.functions.parse import iso_date

    row = spark.createDataFrame([("2023-01-01\n", "2023-01-01")], "a string, b string")
    assert row.select(iso_date(F.col("a")), iso_date(F.col("b"))).first() == (None, dt.date(2023, 1, 1))


def test_a_new_extract_in_the_same_folder_is_used(spark, tmp_path):
    whole = jobs.extract(spark, data_dir("sf0.001"))
    target = str(tmp_path / "lms_loan_daily.parquet")
    whole.write.parquet(target)
    before = jobs.standard_gold(spark, str(tmp_path)).count()
    whole.where("snapshot_date <> '2023-07-01'").write.mode("overwrite").parquet(target)
    assert 0 < jobs.standard_gold(spark, str(tmp_path)).count() < before
