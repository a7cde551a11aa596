"""Connected borrowers and their erasure (all borrowers are made up)."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from loanmart.operators.connections import connected_borrower_exposure, connected_groups
from loanmart.plans import jobs
from loanmart.plans.erasure import erase_retired_borrowers, retired_borrowers, rows_per_customer, without_names
from loanmart.plans.medallion import MedallionStores, medallion_backfill
from loanmart.session import workspace
from loanmart.sources.extract import SOURCE_SCHEMA
from loanmart.sources.stores import SnapshotStore

from compare import count_reads, data_dir

SILVER = "loan_id string, Customer_ID string, balance float, snapshot_date date"


def _groups(links):
    """Each member's smallest connected member, by following links one at a time."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            member = todo.pop()
            if member not in found:
                found[member] = start
                todo.extend(near[member])
    return found


def _exposure(rows, date):
    names, owed = defaultdict(set), {}
    for loan, ids, balance, day in rows:
        names[loan] |= {part.strip().lower() for part in (ids or "").split(";")} - {""}
        if day == date:
            owed[loan] = max(owed.get(loan, balance), balance)
    group = _groups([(a, min(found)) for found in names.values() for a in found])
    out = {}
    for loan, balance in owed.items():
        if names[loan]:
            key = group[min(names[loan])]
            loans, total = out.get(key, (0, 0.0))
            out[key] = (loans + 1, total + balance)
    sizes = defaultdict(int)
    for key in group.values():
        sizes[key] += 1
    return {key: (sizes[key], loans, pytest.approx(total)) for key, (loans, total) in out.items()}


def test_groups_of_chains_stars_and_random_links(spark):
    rng = random.Random(5)
    chain = [(f"c{i:03}", f"c{i + 1:03}") for i in range(60)]
    star = [("s500", f"s{i:03}") for i in range(400, 600) if i != 500]
    loose = [(f"r{rng.randrange(80):02}", f"r{rng.randrange(80):02}") for _ in range(60)]
    links = chain + star + loose + [("x", "x")]
    got = {r.member: r.group_id for r in connected_groups(spark.createDataFrame(links, "a string, b string")).collect()}
    expected = _groups(links)
    assert got == {member: group for member, group in expected.items() if member != group}
    assert connected_groups(spark.createDataFrame([], "a string, b string")).isEmpty()


def test_exposure_of_connected_borrowers(spark):
    last, earlier = dt.date(2024, 12, 1), dt.date(2024, 11, 1)
    rows = [
        ("L1", "A; b", 10.0, last), ("L1", "A; b", 12.0, last), ("L2", "B ;c", 5.0, earlier), ("L3", " C", 7.0, last),
        ("L4", "d", 1.0, last), ("L5", None, 9.0, last), ("L6", " ; ", 9.0, last), ("L7", "e", 3.0, earlier),
        ("L8", None, 2.0, last), ("L8", "D", 2.0, earlier),
    ]
    got = {r.group_id: tuple(r)[1:] for r in connected_borrower_exposure(spark.createDataFrame(rows, SILVER), last).collect()}
    assert got == {"a": (3, 2, 19.0), "d": (1, 2, 3.0)}


def test_exposure_reads_the_history_once_for_names_and_once_for_balances(spark):
    last = dt.date(2024, 12, 1)
    rows = [(f"L{i}", f"B{i % 40};B{i % 7}", 1.0, last) for i in range(100)]
    silver, read = count_reads(spark.createDataFrame(rows, SILVER))
    assert sum(r.loans for r in connected_borrower_exposure(silver, last).collect()) == 100
    assert read.value == 200


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_exposure_of_the_standard_stores(spark, scale):
    silver = jobs.standard_silver(spark, data_dir(scale)).select("loan_id", "Customer_ID", "balance", "snapshot_date")
    got = {r.group_id: tuple(r)[1:] for r in jobs.connected_borrower_exposure(spark, data_dir(scale)).collect()}
    assert got == _exposure(list(map(tuple, silver.collect())), dt.date(2024, 12, 1))


def _row(loan, customer, day):
    return (loan, customer, "2023-01-01", "10", "6", "1000.00", "100.00", "100.00", "0.00", "400.00", day)


ROWS = [
    _row("L1", "Old", "2023-07-01"), _row("L1", "Old", "2023-07-01"), _row("L2", "old ;; New;OLD", "2023-08-01"),
    _row("L3", " new", "2023-12-01"), _row("L4", "Old; ", "2023-08-01"), _row("L5", None, "2023-07-01"), _row("L6", "New; ", "2023-09-01"),
]


@pytest.mark.parametrize("stop_at", [None, 1, 2, 3])
def test_retired_borrowers_are_erased(spark, monkeypatch, stop_at):
    stores, progress = MedallionStores(spark, workspace(spark, "t-er")), workspace(spark, "t-ep")
    medallion_backfill(spark, spark.createDataFrame(ROWS, SOURCE_SCHEMA), stores, "2023-07-01", "2023-12-01")
    since, replace, calls = dt.date(2023, 12, 1), SnapshotStore.replace, []

    def stopping(store, *args, **kwargs):
        calls.append(store)
        result = replace(store, *args, **kwargs)
        if len(calls) == stop_at:
            raise RuntimeError("stopped for the test")
        return result

    monkeypatch.setattr(SnapshotStore, "replace", stopping)
    if stop_at:
        with pytest.raises(RuntimeError):
            erase_retired_borrowers(stores, since, progress)
    erase_retired_borrowers(stores, since, progress)
    day = lambda month: dt.date(2023, month, 1)
    left = {(day(7), None): 3, (day(8), "; New"): 1, (day(8), None): 1, (day(9), "New; "): 1, (day(12), " new"): 1}
    expected = {(layer, *key): n for layer in ("bronze", "silver", "gold") for key, n in left.items()}
    assert {tuple(r)[:3]: r["rows"] for r in rows_per_customer(stores).collect()} == expected
    before = len(calls)
    erase_retired_borrowers(stores, since, workspace(spark, "t-ep"))  # nobody is left to erase
    assert len(calls) == before


def test_rows_stay_where_they_are_to_find_the_snapshots_that_change(spark, capsys):
    stores, limit = MedallionStores(spark, workspace(spark, "t-er")), "spark.sql.autoBroadcastJoinThreshold"
    medallion_backfill(spark, spark.createDataFrame(ROWS, SOURCE_SCHEMA), stores, "2023-07-01", "2023-12-01")
    usual = spark.conf.get(limit)
    spark.conf.set(limit, -1)  # as if all tables were large
    try:
        without_names(stores.bronze, retired_borrowers(stores.bronze.read(), dt.date(2023, 12, 1))).explain()
    finally:
        spark.conf.set(limit, usual)
    assert "BroadcastHashJoin [snapshot_date" in capsys.readouterr().out
