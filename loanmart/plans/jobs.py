"""Ready-to-run jobs over a delivery folder.

Each function takes a session and the folder holding the delivered tables
(``lms_loan_daily``, ``lms_loan_updates``, ``label_definitions``,
``run_requests``) and returns a DataFrame. Jobs that need the layer stores
build the standard backfill (month starts 2023-01-01..2024-12-01, label
30 dpd at 6 mob) once per session and delivery under the cluster's checkpoint
folder, then read the stores back, as a data team's downstream jobs would.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanmart.functions.calendar import month_starts
from loanmart.operators import (
    borrowers, connections, curves, drift, histories, label_history, modelling, paths, payments, portfolio, quality, requests, survival, updates,
)
from loanmart.operators.gold import GOLD_COLUMNS, label_rows
from loanmart.operators.silver import SILVER_COLUMNS, to_silver
from loanmart.plans import erasure, medallion
from loanmart.plans.medallion import MedallionStores
from loanmart.session import workspace
from loanmart.sources.extract import (
    changed_at,
    read_extract,
    read_label_definitions,
    read_run_requests,
    read_updates,
    table_path,
)
from loanmart.sources.lookup import read_loans, write_loan_history

WINDOW_START = "2023-01-01"
WINDOW_END = "2024-12-01"
STANDARD_DPD = 30
STANDARD_MOB = 6
STANDARD_DATES = month_starts(dt.date(2023, 1, 1), dt.date(2024, 12, 1))

_STANDARD: dict[tuple, MedallionStores] = {}
_STORED: dict[tuple, str] = {}


def extract(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The delivered monthly extract, as text."""
    return read_extract(spark, table_path(sf_dir, "lms_loan_daily"))


def update_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The delivered update feed (restatements and late snapshots)."""
    return read_updates(spark, table_path(sf_dir, "lms_loan_updates"))


def label_definitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The delivered default-label definitions."""
    return read_label_definitions(spark, table_path(sf_dir, "label_definitions"))


def run_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The delivered table of requested job runs."""
    return read_run_requests(spark, table_path(sf_dir, "run_requests"))


def _delivery_key(spark: SparkSession, sf_dir: str, stores: str, *tables: str) -> tuple:
    """Names the stores built in this session from the tables as they are now."""
    paths = [table_path(sf_dir, name) for name in tables]
    return (stores, spark.sparkContext.applicationId, *((path, changed_at(spark, path)) for path in paths))


def standard_stores(spark: SparkSession, sf_dir: str) -> MedallionStores:
    """The standard backfill's stores for this folder, built on first use in a session and after each new extract."""
    key = _delivery_key(spark, sf_dir, "standard", "lms_loan_daily")
    stores = _STANDARD.get(key)
    if stores is None:
        stores = MedallionStores(spark, workspace(spark, "standard"))
        medallion.medallion_backfill(
            spark, extract(spark, sf_dir), stores, WINDOW_START, WINDOW_END, STANDARD_DPD, STANDARD_MOB
        )
        _STANDARD[key] = stores
    return stores


def standard_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every snapshot of the standard silver store as one table."""
    return standard_stores(spark, sf_dir).silver.read()


def standard_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every snapshot of the standard (30 dpd, 6 mob) gold store as one table."""
    return standard_stores(spark, sf_dir).gold_for(STANDARD_DPD, STANDARD_MOB)


# ------------------------------------------------------------ medallion jobs
def bronze_ingest(spark: SparkSession, sf_dir: str, snapshot_date: str = "2023-01-01") -> DataFrame:
    """Land one date of the extract in a fresh bronze store and return the landed snapshot."""
    stores = MedallionStores(spark, workspace(spark, "bronze-ingest"))
    return medallion.bronze_ingest(spark, extract(spark, sf_dir), stores, snapshot_date)


def silver_loan_daily(spark: SparkSession, sf_dir: str, snapshot_date: str = "2023-01-01") -> DataFrame:
    """Land and type one date; return the stored silver snapshot."""
    stores = MedallionStores(spark, workspace(spark, "silver"))
    medallion.bronze_ingest(spark, extract(spark, sf_dir), stores, snapshot_date)
    return medallion.silver_snapshot(spark, stores, snapshot_date)


def gold_label_store(
    spark: SparkSession, sf_dir: str, snapshot_date: str = "2023-07-01", dpd: int = 30, mob: int = 6
) -> DataFrame:
    """Land, type and label one date; return the stored gold snapshot."""
    stores = MedallionStores(spark, workspace(spark, "gold"))
    medallion.bronze_ingest(spark, extract(spark, sf_dir), stores, snapshot_date)
    medallion.silver_snapshot(spark, stores, snapshot_date)
    return medallion.gold_snapshot(spark, stores, snapshot_date, dpd, mob).select(*GOLD_COLUMNS)


def medallion_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the standard backfill into fresh stores and return the whole gold store."""
    stores = MedallionStores(spark, workspace(spark, "backfill"))
    medallion.medallion_backfill(
        spark, extract(spark, sf_dir), stores, WINDOW_START, WINDOW_END, STANDARD_DPD, STANDARD_MOB
    )
    return stores.gold_for(STANDARD_DPD, STANDARD_MOB)


def single_snapshot_job(spark: SparkSession, sf_dir: str, snapshot_date: str = "2023-03-31") -> DataFrame:
    """Land one (any calendar) date in bronze, as the command-line job does."""
    return bronze_ingest(spark, sf_dir, snapshot_date)


def label_store_row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows in the whole standard gold store."""
    return standard_gold(spark, sf_dir).agg(F.count(F.lit(1)).alias("row_count"))


def label_store_preview(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` gold rows in (snapshot_date, loan_id, Customer_ID, label) order."""
    return (
        standard_gold(spark, sf_dir)
        .orderBy(
            F.col("snapshot_date").asc_nulls_first(),
            F.col("loan_id").asc_nulls_first(),
            F.col("Customer_ID").asc_nulls_first(),
            F.col("label").asc_nulls_first(),
        )
        .limit(n)
    )


def snapshot_row_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows per date in each layer of the standard backfill (0 for empty snapshots)."""
    stores = standard_stores(spark, sf_dir)
    counts = medallion.layer_counts(stores, STANDARD_DATES)
    return (
        counts.groupBy("snapshot_date")
        .pivot("layer", ["bronze", "silver", "gold"])
        .agg(F.first("row_count"))
        .select(
            "snapshot_date",
            F.col("bronze").cast("long").alias("bronze_rows"),
            F.col("silver").cast("long").alias("silver_rows"),
            F.col("gold").cast("long").alias("gold_rows"),
        )
    )


def definition_stores(spark: SparkSession, sf_dir: str) -> MedallionStores:
    """Gold stores of every label definition, labelled from the standard silver store.

    Written under their own root (one ``label_def=...`` sub-store each), once
    per session and delivery.
    """
    key = _delivery_key(spark, sf_dir, "definitions", "lms_loan_daily", "label_definitions")
    target = _STANDARD.get(key)
    if target is None:
        target = MedallionStores(spark, workspace(spark, "per-definition"))
        medallion.build_gold_per_definition(
            standard_stores(spark, sf_dir), label_definitions(spark, sf_dir), STANDARD_DATES, target=target
        )
        _STANDARD[key] = target
    return target


def label_store_per_definition(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Gold stores for every label definition over the standard window, read back as one table."""
    stores = definition_stores(spark, sf_dir)
    defs = label_definitions(spark, sf_dir)
    names = defs.select(
        "label_def_id",
        F.concat(F.col("dpd").cast("string"), F.lit("dpd_"), F.col("mob").cast("string"), F.lit("mob")).alias(
            "label_def"
        ),
    )
    gold = stores.gold.read().where(F.col("snapshot_date").isin(STANDARD_DATES))
    return gold.join(names, "label_def").select("label_def_id", *GOLD_COLUMNS)


# ----------------------------------------------------------------- analysis
def vintage_analysis(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bad-rate curve per month on book for loans started before 2024-01-01 (30+ dpd)."""
    return curves.vintage_analysis(standard_silver(spark, sf_dir))


def final_installment_bads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The flagged completed-loan cohort's rows at installment 10, bad and good alike."""
    return curves.final_installment_bads(standard_silver(spark, sf_dir))


def vintage_curve_by_origination_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bad-rate curves split by origination month, to compare vintages."""
    return curves.vintage_curves_by_origination_month(standard_silver(spark, sf_dir))


def bad_rate_curves_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bad-rate curve once for every dpd threshold a label definition uses."""
    thresholds = label_definitions(spark, sf_dir).select(F.col("dpd").alias("dpd_threshold")).distinct()
    return curves.bad_rate_curves_by_threshold(standard_silver(spark, sf_dir), thresholds)


def bad_rate_by_tenure_and_mob(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bad-rate curve split by loan tenure."""
    return curves.bad_rate_by_tenure_and_mob(standard_silver(spark, sf_dir))


def ever_bad_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cumulative default curve: share of loans seen at each mob that were ever 30+ dpd by then."""
    return curves.ever_bad_curve(standard_silver(spark, sf_dir))


def time_to_first_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each loan that reached 30+ dpd, the first snapshot, mob and dpd at which it did."""
    return curves.time_to_first_default(standard_silver(spark, sf_dir))


def vintage_default_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vintage's cumulative default rate projected to the longest observed mob (chain ladder)."""
    return curves.vintage_default_projection(standard_silver(spark, sf_dir))


def label_rate_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled rows, bad rows and bad rate per label definition and snapshot date."""
    per_def = label_store_per_definition(spark, sf_dir)
    return portfolio.label_rate_by_snapshot(per_def)


def delinquency_bucket_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Arrears ageing per date: rows, balance and overdue amount per dpd bucket."""
    return portfolio.delinquency_bucket_summary(standard_silver(spark, sf_dir))


def roll_rate_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Month-to-month transition counts and shares between dpd buckets."""
    return portfolio.roll_rate_matrix(standard_silver(spark, sf_dir))


def cure_rate_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of 30+ dpd loans that are fully current the next month, per date."""
    return portfolio.cure_rate_by_snapshot(standard_silver(spark, sf_dir), STANDARD_DATES)


def portfolio_summary_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans, rows, balance, arrears and 30+ dpd loans per snapshot date."""
    return portfolio.portfolio_summary_by_snapshot(standard_silver(spark, sf_dir))


def origination_volume_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """New loans and principal per origination month, from month-on-book-zero rows."""
    return portfolio.origination_volume_by_month(standard_silver(spark, sf_dir))


def customer_exposure_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans, balance, arrears and worst dpd per borrower on the last month of the window."""
    snapshot = standard_stores(spark, sf_dir).silver.read_snapshot(STANDARD_DATES[-1])
    return portfolio.customer_exposure(snapshot)


def customer_label_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Labelled and bad loans per borrower under the standard label."""
    return portfolio.customer_label_summary(standard_gold(spark, sf_dir))


def loan_latest_snapshot(spark: SparkSession, sf_dir: str, as_of: dt.date = dt.date(2024, 6, 1)) -> DataFrame:
    """Each loan's most recent (worst) row on or before the as-of date."""
    return portfolio.loan_latest_snapshot(standard_silver(spark, sf_dir), as_of)


def panel_gap_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans whose monthly history misses month starts between first and last snapshot."""
    return portfolio.panel_gap_report(standard_silver(spark, sf_dir))


def installment_sequence_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose installment number disagrees with the months since the loan started."""
    return portfolio.installment_sequence_anomalies(standard_silver(spark, sf_dir))


def top_customers_by_arrears(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten borrowers with the largest arrears on each date."""
    return portfolio.top_customers_by_arrears(standard_silver(spark, sf_dir))


def distinct_customers_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact distinct borrowers and loans per snapshot date."""
    return portfolio.distinct_customers_by_snapshot(standard_silver(spark, sf_dir))


def approx_distinct_customers_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct borrowers per date with a fixed-size sketch per date."""
    return portfolio.approx_distinct_customers_by_snapshot(standard_silver(spark, sf_dir))


def approx_dpd_quantiles_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of dpd per date."""
    return portfolio.approx_dpd_quantiles_by_snapshot(standard_silver(spark, sf_dir))


def write_off_candidates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans 90+ dpd with a balance outstanding at their latest snapshot."""
    return portfolio.write_off_candidates(standard_silver(spark, sf_dir))


def payment_coverage_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Amounts due and paid per date and the share paid."""
    return portfolio.payment_coverage_by_snapshot(standard_silver(spark, sf_dir))


def credit_balance_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows and loans in credit (negative arrears) per date, with the credit held."""
    return portfolio.credit_balance_report(standard_silver(spark, sf_dir))


def label_rate_by_amount_band(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of bad standard labels by loan size band."""
    return portfolio.label_rate_by_amount_band(standard_silver(spark, sf_dir))


def borderline_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standard-label rows marked good although in arrears, with the reason."""
    return portfolio.borderline_labels(standard_silver(spark, sf_dir))


def label_definition_agreement(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cross-tabulation of 30 and 90 dpd labels at month on book 6."""
    return portfolio.label_definition_agreement(standard_silver(spark, sf_dir))


def concurrent_loans_per_customer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Borrowers with two or more loans on the same date, with their balance."""
    return portfolio.concurrent_loans_per_customer(standard_silver(spark, sf_dir))


def first_missed_month_cohorts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot rows and loans by the month their first missed installment fell in."""
    return portfolio.first_missed_month_cohorts(standard_silver(spark, sf_dir))


def arrears_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """When each loan fell into arrears, for how long, how deep, and how it ended."""
    return histories.arrears_spells(standard_silver(spark, sf_dir), STANDARD_DATES[-1])


def balance_roll_forward(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the outstanding balance moved from each month to the next."""
    return histories.balance_roll_forward(standard_silver(spark, sf_dir), STANDARD_DATES)


def borrower_history_at_origination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the books showed about each new loan's borrower, beside how the loan turned out."""
    return histories.borrower_history_at_origination(standard_silver(spark, sf_dir), standard_gold(spark, sf_dir))


def dpd_from_payments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Days past due by the payments booked, beside the value reconstructed from a row's arrears."""
    bronze = standard_stores(spark, sf_dir).bronze.read()
    silver = to_silver(bronze.withColumn("loan_amt_text", F.col("loan_amt")))
    return histories.dpd_from_payments(silver, spark.read.parquet(table_path(sf_dir, "loan_payments")))


def payment_allocation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which payment settled which installment, and which installments a returned payment opened again."""
    return payments.allocate_payments(
        spark.read.parquet(table_path(sf_dir, "loan_payments")), payments.loan_terms(extract(spark, sf_dir))
    )


def default_survival_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of loans still free of default at each age, late entry and running loans counted fairly."""
    return survival.default_survival_curve(standard_silver(spark, sf_dir))


def bad_rate_confidence_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The bad-rate curve with a 95% band per month on book."""
    return survival.bad_rate_confidence_bands(standard_silver(spark, sf_dir))


def common_paths_to_default(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sequences of arrears states that at least 5% of defaulting loans pass through."""
    return paths.common_paths_to_default(standard_silver(spark, sf_dir))


def portfolio_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each month's loan mix has moved away from the first month's, per characteristic."""
    return drift.portfolio_drift(standard_silver(spark, sf_dir), STANDARD_DATES[0])


def _stored_once(spark: SparkSession, sf_dir: str, name: str, tables: Sequence[str], write: Callable[[str], None]) -> str:
    """The folder of a derived table, written on first use in a session and after each new delivery."""
    key = _delivery_key(spark, sf_dir, name, *tables)
    if key not in _STORED:
        path = workspace(spark, name)
        write(path)
        _STORED[key] = path
    return _STORED[key]


def returning_borrowers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Borrowers that any two months share and those lost between them, from stored summaries of each month."""
    write = lambda path: borrowers.borrower_summaries(standard_silver(spark, sf_dir)).write.parquet(path)
    path = _stored_once(spark, sf_dir, "borrower-summaries", ["lms_loan_daily"], write)
    return borrowers.returning_borrowers(spark.read.schema("snapshot_date date, borrowers binary").parquet(path), STANDARD_DATES)


ENQUIRY = ("LN000000007", "LN000000042", "LN000000123", "LN999999999")


def loan_history_lookup(spark: SparkSession, sf_dir: str, loan_ids: Sequence[str] = ENQUIRY) -> DataFrame:
    """All months of a few named loans, from a stored history laid out for finding single loans."""
    path = _stored_once(
        spark, sf_dir, "loan-history", ["lms_loan_daily"], lambda path: write_loan_history(standard_silver(spark, sf_dir), path)
    )
    return read_loans(spark, path, loan_ids)


# Moments at which the labels are looked back on, 00:00 UTC.
LOOK_BACKS = tuple(dt.datetime(2025, *day, tzinfo=dt.timezone.utc) for day in ((6, 1), (7, 1), (8, 15), (12, 1)))


def labels_as_known_on(spark: SparkSession, sf_dir: str, moments: Sequence[dt.datetime] = LOOK_BACKS) -> DataFrame:
    """The standard labels as they stood at past moments, from their stored history."""

    def write(path: str) -> None:
        label_history.label_history(
            extract(spark, sf_dir), update_feed(spark, sf_dir), STANDARD_DATES, STANDARD_DPD, STANDARD_MOB
        ).write.parquet(path)

    path = _stored_once(spark, sf_dir, "label-history", ["lms_loan_daily", "lms_loan_updates"], write)
    return label_history.labels_known_at(spark.read.schema(label_history.HISTORY_DDL).parquet(path), moments)


# ------------------------------------------------------------------ quality
def source_row_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine untypable extract rows into their own table and return it."""
    target = workspace(spark, "quarantine")
    quality.quarantine_rows(extract(spark, sf_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def duplicate_snapshot_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loan snapshots delivered more than once, exact repeats versus conflicting versions."""
    return quality.duplicate_snapshot_report(extract(spark, sf_dir))


def customer_id_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Borrower keys written several ways that differ only in case or surrounding spaces."""
    return quality.customer_id_variants(extract(spark, sf_dir))


def extract_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which columns of the extract appear, vanish or change type from one month to the next."""
    return drift.schema_drift(standard_stores(spark, sf_dir).bronze.read())


# ------------------------------------------------------------------ updates
def updates_latest_version(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The latest delivered version of each loan snapshot in the update feed."""
    return updates.latest_versions(update_feed(spark, sf_dir))


def late_update_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update messages that arrived more than 35 days after their snapshot date."""
    return updates.late_updates(update_feed(spark, sf_dir))


def upsert_stores(spark: SparkSession, sf_dir: str) -> MedallionStores:
    """The standard backfill built afresh, then with the update feed merged in (see :func:`apply_updates`).

    Built once per session and delivery, like the standard stores.
    """
    key = _delivery_key(spark, sf_dir, "upsert", "lms_loan_daily", "lms_loan_updates")
    stores = _STANDARD.get(key)
    if stores is None:
        stores = MedallionStores(spark, workspace(spark, "upsert"))
        medallion.medallion_backfill(
            spark, extract(spark, sf_dir), stores, WINDOW_START, WINDOW_END, STANDARD_DPD, STANDARD_MOB
        )
        apply_updates(spark, stores, extract(spark, sf_dir), update_feed(spark, sf_dir), STANDARD_DATES)
        _STANDARD[key] = stores
    return stores


def apply_updates(
    spark: SparkSession,
    stores: MedallionStores,
    extract_df: DataFrame,
    feed: DataFrame,
    dates,
    dpd: int = STANDARD_DPD,
    mob: int = STANDARD_MOB,
) -> list:
    """Merge the feed's latest versions into the extract and rebuild only the touched dates.

    The set of touched dates is at most the window's dates; the bronze,
    silver and gold snapshots of those dates are replaced, all others are left
    as they are. Re-running with the same feed rewrites the same rows.
    """
    # Written once: the touched dates and the merge both read it.
    spark, path = stores.spark, workspace(stores.spark, "latest-updates")
    found = updates.latest_versions(feed)
    found.write.parquet(path)
    latest = spark.read.schema(found.schema).parquet(path)
    touched_rows = updates.updated_dates(latest).where(F.col("snapshot_date").isin(list(dates))).collect()
    touched = sorted(r.snapshot_date for r in touched_rows)
    if not touched:
        return []
    merged = updates.merge_updates(extract_df, latest)
    medallion.land_bronze(merged, stores, touched)
    medallion.build_silver(stores, touched)
    medallion.build_gold(stores, touched, dpd, mob)
    return touched


def silver_upsert_from_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The silver store after the update feed's latest versions are merged in."""
    return upsert_stores(spark, sf_dir).silver.read()


def label_store_change_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Standard labels that change when the update feed is merged."""
    before = standard_gold(spark, sf_dir)
    after = upsert_stores(spark, sf_dir).gold_for(STANDARD_DPD, STANDARD_MOB)
    b = before.groupBy("loan_id", "snapshot_date").agg(F.max("label").alias("before_label"))
    a = after.groupBy("loan_id", "snapshot_date").agg(F.max("label").alias("after_label"))
    return b.join(a, ["loan_id", "snapshot_date"], "full").where(
        ~F.col("before_label").eqNullSafe(F.col("after_label"))
    )


# ----------------------------------------------------------------- requests
def run_request_dispatch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of each run request and the dates it would process, before any data is read."""
    return requests.dispatch_requests(run_requests(spark, sf_dir), label_definitions(spark, sf_dir)).select(
        "request_id", "status", "first_date", "n_dates", "date_token"
    )


def month_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The month starts each valid backfill request covers."""
    return requests.request_calendar(run_requests(spark, sf_dir))


def in_memory_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Silver of the standard window computed straight from the extract, without stores."""
    texts = [d.isoformat() for d in STANDARD_DATES]
    return to_silver(extract(spark, sf_dir).where(F.col("snapshot_date").isin(texts))).select(*SILVER_COLUMNS)


def standard_labels_in_memory(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which loans are 30+ days past due at month 6: the standard labels without any writes."""
    return label_rows(in_memory_silver(spark, sf_dir), STANDARD_DPD, STANDARD_MOB)



def bronze_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Land the standard window's bronze snapshots as headed CSV and read them back by header."""
    stores = MedallionStores(spark, workspace(spark, "bronze-csv"), bronze_format="csv")
    medallion.land_bronze(extract(spark, sf_dir), stores, STANDARD_DATES)
    return stores.bronze.read()


# ------------------------------------------------------ sampling and models
def loan_level_sample(spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A reproducible sample of about one loan in ten, every row of each chosen loan."""
    return modelling.loan_level_sample(standard_silver(spark, sf_dir), fraction, seed)


def sampled_bad_rate_curve(spark: SparkSession, sf_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """The bad-rate curve estimated from the loan-level sample."""
    return modelling.sampled_bad_rate_curve(standard_silver(spark, sf_dir), fraction, seed)


def roll_rate_steady_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long-run bucket shares if the window's roll rates continued unchanged."""
    return modelling.roll_rate_steady_state(standard_silver(spark, sf_dir), STANDARD_DATES[-1])


def default_logit_coefficients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the baseline logit of the standard label on the mob-3 state; save and return the coefficients."""
    features = modelling.early_state_features(standard_gold(spark, sf_dir), standard_silver(spark, sf_dir))
    model = modelling.fit_default_logit(features)
    target = workspace(spark, "logit-coefficients")
    spark.createDataFrame(modelling.logit_coefficients(model), "term string, coefficient double").coalesce(
        1
    ).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def _trained_model(spark: SparkSession, sf_dir: str):
    target = workspace(spark, "default-model")
    _, metrics = modelling.train_default_model(
        standard_gold(spark, sf_dir), standard_silver(spark, sf_dir), target
    )
    return target, metrics


def default_model_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the default model, save it, and return its train and held-out metrics."""
    _, metrics = _trained_model(spark, sf_dir)
    return metrics


def default_score_current_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every loan on the latest snapshot with the saved model and store the scores."""
    from pyspark.ml import PipelineModel

    path, _ = _trained_model(spark, sf_dir)
    model = PipelineModel.load(path)
    scores = modelling.score_loans(model, standard_silver(spark, sf_dir), STANDARD_DATES[-1])
    target = workspace(spark, "default-scores")
    scores.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def loan_behaviour_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans grouped by repayment behaviour (k-means on behaviour features)."""
    return modelling.loan_behaviour_clusters(standard_silver(spark, sf_dir))


def connected_borrower_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Loans and balance, on the window's last month start, of borrowers connected through shared loans."""
    return connections.connected_borrower_exposure(standard_silver(spark, sf_dir), STANDARD_DATES[-1])


def retired_borrower_erasure(spark: SparkSession, sf_dir: str, since: dt.date = dt.date(2023, 12, 1)) -> DataFrame:
    """Build the standard stores, erase the borrowers not seen since a date, and count rows per Customer_ID left."""
    stores = MedallionStores(spark, workspace(spark, "erasure"))
    medallion.medallion_backfill(
        spark, extract(spark, sf_dir), stores, WINDOW_START, WINDOW_END, STANDARD_DPD, STANDARD_MOB
    )
    erasure.erase_retired_borrowers(stores, since, workspace(spark, "erasure-progress"))
    return erasure.rows_per_customer(stores)


def run_request_execution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Carry out every valid run request, in order, against one set of shared stores."""
    from loanmart.plans.requests import execute_requests

    stores = MedallionStores(spark, workspace(spark, "requested-runs"))
    return execute_requests(
        spark, extract(spark, sf_dir), stores, run_requests(spark, sf_dir), label_definitions(spark, sf_dir)
    )


def load_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each write of the standard backfill recorded: layer, snapshot date, rows, run and time.

    Read from the load logs the stores keep beside their data, so the audit
    needs no pass over the data itself.
    """
    return medallion.load_audit(standard_stores(spark, sf_dir))
