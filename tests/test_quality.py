"""Data-quality reports on rows built by the test (values are made up)."""

from loanmart.operators.quality import customer_id_variants, duplicate_snapshot_report, quarantine_rows
from loanmart.sources.extract import SOURCE_COLUMNS

COLS = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)


def _row(loan="L1", cust="CUS_0x1", start="2023-01-01", tenure="10", inst="6", due="100.00",
         paid="100.00", overdue="0.00", balance="500.00", snap="2023-07-01"):
    return (loan, cust, start, tenure, inst, "1000.00", due, paid, overdue, balance, snap)


def test_duplicate_versions_respect_null_positions(spark):
    rows = [
        _row(cust=None, start="x"),
        _row(cust="x", start=None),  # same values, NULL in another column: a different version
        _row(),
        _row(),
        _row(loan="L2", snap=None),
        _row(loan="L2", snap=None),
        _row(loan="L3"),
    ]
    got = {(r.loan_id, r.snapshot_date): (r.rows, r.versions) for r in duplicate_snapshot_report(spark.createDataFrame(rows, COLS)).collect()}
    assert got == {("L1", "2023-07-01"): (4, 3), ("L2", None): (2, 1)}


def test_quarantine_names_bad_columns_in_order(spark):
    rows = [
        _row(loan="ok"),
        _row(loan="bad1", tenure="n/a", paid="NaN", snap=None),
        _row(loan="bad2", start="1/1/2023", balance=" 12.5 ", due="nan"),
        _row(loan="keys_never_bad", cust=None),
    ]
    got = {r.loan_id: r.bad_columns for r in quarantine_rows(spark.createDataFrame(rows, COLS)).collect()}
    assert got == {"bad1": ["tenure", "paid_amt", "snapshot_date"], "bad2": ["loan_start_date", "due_amt"]}


def test_customer_id_variants(spark):
    rows = [_row(cust="CUS_0xAB"), _row(cust=" cus_0xab"), _row(cust="cus_0xab\t"), _row(cust="CUS_0xCD"), _row(cust=None)]
    got = [(r.normal_id, r.variants, r.rows) for r in customer_id_variants(spark.createDataFrame(rows, COLS)).collect()]
    assert got == [("cus_0xab", 3, 3)]
