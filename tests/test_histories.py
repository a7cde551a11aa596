"""Reports on loan histories, worked out by hand or by plain Python on made-up loans."""

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanmart.operators.borrowers import borrower_summaries, returning_borrowers
from loanmart.operators.drift import portfolio_drift, schema_drift
from loanmart.operators.label_history import label_history, labels_known_at
from loanmart.operators.paths import common_paths_to_default
from loanmart.operators.payments import allocate_payments
from loanmart.operators.survival import bad_rate_confidence_bands, default_survival_curve
from loanmart.plans import jobs
from loanmart.sources.lookup import read_loans, write_loan_history

from compare import data_dir

MONTHS = [dt.date(2023, m, 1) for m in range(1, 13)]


def test_survival_counts_late_entries_and_running_loans(spark):
    # a defaults at age 2; b is seen from age 2 on and defaults at age 3; c runs from 0 to 3; d starts in default; e has no start.
    seen = [("a", 1, [0, 0, 40]), ("b", -1, [0, 31]), ("c", 1, [0, 0, None, 5]), ("d", 1, [30, 0]), ("e", None, [0, 0, 90])]
    start = lambda m: None if m is None else MONTHS[0] if m == 1 else dt.date(2022, 11, 1)
    rows = [(name, MONTHS[i], start(m), dpd) for name, m, states in seen for i, dpd in enumerate(states)]
    silver = spark.createDataFrame(rows + rows[:3], "loan_id string, snapshot_date date, loan_start_date date, dpd int")
    found = {r.age: r[1:] for r in default_survival_curve(silver).collect()}
    assert found[1] == (2, 0, 1.0, 0.0)
    assert found[2] == (2, 1, 0.5, pytest.approx(0.5 * math.sqrt(1 / 2)))
    assert found[3] == (2, 1, 0.25, pytest.approx(0.25 * math.sqrt(1 / 2 + 1 / 2)))
    assert len(found) == 3


def test_payments_settle_and_reopen_installments(spark):
    terms = spark.createDataFrame([("a", 3, 100), ("b", 0, 100)], "loan_id string, installments long, debt long")
    day = dt.date(2023, 1, 1)
    paid = [(1, "a", day, 50), (1, "a", day, 50), (2, "a", day, -40), (3, "a", day, 120), (4, "b", day, 7), (5, "c", day, -7), (6, "a", day, 0)]
    payments = spark.createDataFrame(paid, "payment_id long, loan_id string, paid_on date, amount_cents long")
    found = {(r.payment_id, r.installment): r.cents for r in allocate_payments(payments, terms).collect()}
    # The installments end at 33, 66 and 100 cents.
    assert found == {(1, 1): 33, (1, 2): 17, (2, 2): -17, (2, 1): -23, (3, 1): 23, (3, 2): 33, (3, 3): 34, (3, 0): 30, (4, 0): 7, (5, 0): -7}


def test_labels_as_known_equal_a_rebuild_from_the_messages_received_by_then(spark, tmp_path):
    folder = data_dir("sf0.001")
    extract, feed = jobs.extract(spark, folder), jobs.update_feed(spark, folder)
    history = label_history(extract, feed, jobs.STANDARD_DATES, 30, 6)
    for moment in (dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 7, 20, 11, 30, tzinfo=dt.timezone.utc)):
        by_then = feed.where(F.col("received_at") <= F.timestamp_micros(F.lit(int(moment.timestamp() * 1e6))))
        stores = jobs.MedallionStores(spark, str(tmp_path / str(moment.year)))
        jobs.medallion.medallion_backfill(spark, extract, stores, jobs.WINDOW_START, jobs.WINDOW_END, 30, 6)
        jobs.apply_updates(spark, stores, extract, by_then, jobs.STANDARD_DATES)
        rebuilt = Counter(map(tuple, stores.gold_for(30, 6).collect()))
        assert Counter(map(tuple, labels_known_at(history, [moment]).drop("as_of").collect())) == rebuilt


def test_a_lookup_reads_few_row_groups(spark, tmp_path):
    loans = spark.range(200_000).select(F.format_string("LN%09d", F.col("id") % 20_000).alias("loan_id"), F.lit(MONTHS[0]).alias("snapshot_date"), F.rand(1).alias("balance"))
    path = str(tmp_path / "history")
    write_loan_history(loans, path, row_group_bytes=64 * 1024)
    wanted = ["LN000000007", "LN000011111", "LN000000007", "nobody"]
    assert Counter(r.loan_id for r in read_loans(spark, path, wanted).collect()) == {"LN000000007": 10, "LN000011111": 10}
    groups = [
        (column.statistics.min, column.statistics.max)
        for file in (tmp_path / "history").glob("*.parquet")
        for metadata in [pq.ParquetFile(file).metadata]
        for column in (metadata.row_group(i).column(0) for i in range(metadata.num_row_groups))
    ]
    touched = [g for g in groups if any(g[0] <= name <= g[1] for name in wanted)]
    assert len(groups) >= 8 and len(touched) <= 4
    plan = read_loans(spark, path, wanted)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(loan_id" in plan


def test_bands_match_a_plain_bootstrap(spark):
    random = np.random.default_rng(5)
    states = np.where(random.random((400, 1)) < 0.3, 45, 0) * (random.random((400, 6)) < 0.8)
    rows = [(f"L{i}", MONTHS[0], MONTHS[m], m, int(d)) for i, loan in enumerate(states) for m, d in enumerate(loan)]
    silver = spark.createDataFrame(rows, "loan_id string, loan_start_date date, snapshot_date date, mob int, dpd int")
    found = {r.mob: r for r in bad_rate_confidence_bands(silver, replicates=4000).collect()}
    again = {r.mob: r for r in bad_rate_confidence_bands(silver.repartition(7), replicates=4000).collect()}
    assert found == again
    redrawn = np.array([(states[random.integers(0, 400, 400)] >= 30).mean(axis=0) for _ in range(4000)])
    for mob, (low, high) in enumerate(np.quantile(redrawn, [0.025, 0.975], axis=0).T):
        assert found[mob].bad_rate == pytest.approx((states[:, mob] >= 30).mean())
        assert abs(found[mob].low - low) <= 0.15 * (high - low) and abs(found[mob].high - high) <= 0.15 * (high - low)


def test_shared_and_lost_borrowers_are_near_the_exact_numbers(spark):
    # Month m has the borrowers from 20,000 m up to 20,000 m + 60,000, each twice; the last month has none.
    rows = spark.range(60_000).select(F.explode(F.lit([0, 1, 2, 0, 1, 2])).alias("m"), "id")
    silver = rows.select(F.add_months(F.lit(MONTHS[0]), F.col("m")).alias("snapshot_date"), (F.col("id") + F.col("m") * 20_000).cast("string").alias("Customer_ID"))
    silver = silver.union(silver.sparkSession.createDataFrame([(MONTHS[0], None)], "snapshot_date date, Customer_ID string"))
    found = {(r.first_date.month, r.second_date.month): (r.shared, r.lost) for r in returning_borrowers(borrower_summaries(silver), MONTHS[:4]).collect()}
    exact = {(1, 2): (40_000, 20_000), (1, 3): (20_000, 40_000), (2, 3): (40_000, 20_000), (1, 4): (0, 60_000), (2, 4): (0, 60_000), (3, 4): (0, 60_000)}
    assert found.keys() == exact.keys()
    for pair, numbers in exact.items():
        assert all(abs(a - b) <= 0.05 * 60_000 for a, b in zip(found[pair], numbers)), pair


def test_common_paths_equal_a_brute_force_count(spark):
    random = np.random.default_rng(3)
    names = {0: "current", 5: "1-29", 45: "30-59", 70: "60-89", 95: "90+", None: "unknown"}
    loans = [[list(names)[i] for i in random.choice(6, size=random.integers(1, 11), p=[0.4, 0.2, 0.12, 0.1, 0.13, 0.05])] for _ in range(150)]
    months = lambda loan: sorted(random.choice(12, len(loan), replace=False))  # some months are missing
    rows = [(f"L{i}", MONTHS[m], d) for i, loan in enumerate(loans) for m, d in zip(months(loan), loan)]
    silver = spark.createDataFrame(rows + rows[:40], "loan_id string, snapshot_date date, dpd int")
    paths = [[names[d] for d in loan] for loan in loans]
    paths = [path[: path.index("90+")] for path in paths if "90+" in path]
    counts = Counter(p for path in paths for p in {c for n in range(len(path) + 1) for c in combinations(path, n)})
    expected = {" > ".join([*p, "90+"]): (len(p) + 1, n, n / len(paths)) for p, n in counts.items() if n >= 0.05 * len(paths)}
    found = common_paths_to_default(silver).collect()
    assert {r.pattern: (r.length, r.loans, r.share) for r in found} == expected and len(found) == len(expected) > 20
    assert common_paths_to_default(silver.where("dpd = 0")).collect() == []


def test_drift_with_empty_bins(spark):
    # Base: 1 to 10, so the cuts are 1 to 9. A month with 1 only leaves nine bins of ten empty.
    rows = [(MONTHS[0], v) for v in range(1, 11)] + [(MONTHS[1], 1)] * 3 + [(MONTHS[2], v) for v in range(1, 11)] * 2
    silver = spark.createDataFrame(rows, "snapshot_date date, tenure int")
    found = {r.snapshot_date: r.stability_index for r in portfolio_drift(silver, MONTHS[0], ["tenure"]).collect()}
    moved = 0.9 * math.log(10) + 9 * (0.0001 - 0.1) * math.log(0.001)
    assert found == {MONTHS[0]: 0, MONTHS[1]: pytest.approx(moved), MONTHS[2]: pytest.approx(0)}
    assert portfolio_drift(silver, MONTHS[5], ["tenure"]).collect() == []


def test_schema_drift_of_made_up_deliveries(spark):
    day = [d.isoformat() for d in MONTHS]
    rows = [(day[0], "1", None, "2023-01-01"), (day[0], " -20 ", None, None), (day[1], "1.5", "x", "2023-02-30"), (day[1], "NaN", None, None), (day[3], "07", None, "2024-02-29")]
    found = {(r.snapshot_date.month, r.column_name): r[2:] for r in schema_drift(spark.createDataFrame(rows, "snapshot_date string, amount string, `new.one` string, day string")).collect()}
    assert found == {
        (1, "amount"): ("integer", "first", 2, 0, 0, 0), (2, "amount"): ("decimal", "retyped", 0, 2, 0, 0), (4, "amount"): ("text", "retyped", 0, 0, 0, 1),
        (1, "new.one"): ("empty", "first", 0, 0, 0, 0), (2, "new.one"): ("text", "appeared", 0, 0, 0, 1), (4, "new.one"): ("empty", "vanished", 0, 0, 0, 0),
        (1, "day"): ("date", "first", 0, 0, 1, 0), (2, "day"): ("text", "retyped", 0, 0, 0, 1), (4, "day"): ("date", "retyped", 0, 0, 1, 0),
    }
