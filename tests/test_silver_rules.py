"""Silver and gold rules on hand-worked edge rows, with ANSI mode on and off."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loanmart.functions.parse import amount, whole_number
from loanmart.operators.gold import label_rows
from loanmart.operators.quality import quarantine_rows
from loanmart.operators.silver import SILVER_COLUMNS, to_silver
from loanmart.sources.extract import SOURCE_COLUMNS

D = dt.date

# (loan_id, snapshot_date, installment_num, due_amt, overdue_amt) -> expected
# (mob, installments_missed, first_missed_date, dpd, label at 30 dpd / 6 mob or None)
EDGE_ROWS = [
    ("current", "2023-07-01", "6", "1000", "0", 6, 0, None, 0, 0),
    ("origination", "2023-01-01", "0", "0", "0", 0, 0, None, 0, None),
    ("one_missed", "2023-07-01", "6", "1000", "1000", 6, 1, D(2023, 6, 1), 30, 1),
    ("february", "2023-03-01", "6", "1000", "1000", 6, 1, D(2023, 2, 1), 28, 0),
    ("leap_february", "2024-03-01", "6", "1000", "1000", 6, 1, D(2024, 2, 1), 29, 0),
    ("tiny_arrears", "2023-08-01", "6", "1000", "1", 6, 1, D(2023, 7, 1), 31, 1),
    ("partial", "2023-07-01", "6", "1000", "2500", 6, 3, D(2023, 4, 1), 91, 1),
    ("zero_due", "2023-07-01", "6", "0", "500", 6, 0, None, None, 0),
    ("null_due", "2023-07-01", "6", None, "500", 6, 0, None, None, 0),
    ("null_overdue", "2023-07-01", "6", "1000", None, 6, 0, None, 0, 0),
    ("in_credit", "2023-07-01", "6", "1000", "-1500", 6, -1, None, 0, 0),
    ("negative_due", "2023-07-01", "6", "-1000", "1500", 6, -1, None, None, 0),
    ("month_end", "2023-03-31", "6", "1000", "1000", 6, 1, D(2023, 2, 28), 31, 1),
    ("float32", "2023-07-01", "6", "100.20", "300.60", 6, 4, D(2023, 3, 1), 122, 1),
    ("null_installment", "2023-07-01", None, "1000", "0", 0, 0, None, 0, None),
    ("dot_zero", "2023-07-01", "6.0", "1000", "0", 6, 0, None, 0, 0),
    ("nan_overdue", "2023-07-01", "6", "1000", "NaN", 6, 0, None, 0, 0),
]


def _bronze(spark, rows):
    data = []
    for loan_id, snap, inst, due, overdue, *_ in rows:
        data.append(
            (loan_id, "CUS_0x0000001", "2023-01-01", "10", inst, "10000.00", due, "0.00", overdue, " 5000.00 ", snap)
        )
    return spark.createDataFrame(data, ", ".join(f"{c} string" for c in SOURCE_COLUMNS))


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_rows(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        silver = to_silver(_bronze(spark, EDGE_ROWS))
        assert silver.columns == SILVER_COLUMNS
        got = {r.loan_id: r for r in silver.collect()}
        labels = {r.loan_id: r.label for r in label_rows(silver, 30, 6).collect()}
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
    for loan_id, _, _, _, _, mob, missed, first, dpd, label in EDGE_ROWS:
        row = got[loan_id]
        assert (row.mob, row.installments_missed, row.first_missed_date, row.dpd) == (mob, missed, first, dpd), loan_id
        assert labels.get(loan_id) == label, loan_id
        assert row.balance == 5000.0


def test_casts_and_fill(spark):
    # Invented dirty values of the kinds the extract delivers.
    cols = ", ".join(f"{c} string" for c in SOURCE_COLUMNS)
    rows = [
        ("007", " cus_0xabc ", "unknown", "n/a", "6.0", "1e3", "10.00", "NaN", "0", "12.5 ", "2023-01-01"),
        ("x", None, "1/1/2023", "10.7", "-0.9", None, "1", "2", "0", "bad", "2023-1-1"),
        ("y", "c", "2024-02-30", "24", "3", "100", "10", "10", "0", "0", "2023-01-01T00:00"),
    ]
    out = {r.loan_id: r for r in to_silver(spark.createDataFrame(rows, cols)).collect()}
    a, b, c = out["007"], out["x"], out["y"]
    assert a.Customer_ID == " cus_0xabc " and a.loan_start_date is None
    assert (a.tenure, a.installment_num, a.loan_amt, a.paid_amt, a.balance) == (0, 6, 1000.0, 0.0, 12.5)
    assert b.Customer_ID is None and b.loan_start_date is None and b.snapshot_date is None
    assert (b.tenure, b.installment_num, b.loan_amt, b.balance) == (10, 0, 0.0, 0.0)
    assert c.loan_start_date is None and c.snapshot_date is None


def test_extra_columns_pass_and_missing_column_fails(spark):
    cols = SOURCE_COLUMNS + ["branch"]
    df = spark.createDataFrame([tuple(["1"] * 10 + ["2023-01-01", "north"])], ", ".join(f"{c} string" for c in cols))
    silver = to_silver(df)
    assert silver.columns == SILVER_COLUMNS + ["branch"]
    assert silver.first().branch == "north"
    with pytest.raises(ValueError):
        to_silver(df.drop("due_amt"))


def test_plan_stays_in_the_jvm(spark):
    silver = to_silver(_bronze(spark, EDGE_ROWS))
    plan = silver._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_label_threshold_is_monotone(spark):
    silver = to_silver(_bronze(spark, EDGE_ROWS))
    low = {r.loan_id: r.label for r in label_rows(silver, 30, 6).collect()}
    high = {r.loan_id: r.label for r in label_rows(silver, 90, 6).collect()}
    assert all(high[k] <= low[k] for k in low)
    assert label_rows(silver, 30, 6).select(F.first("label_def")).first()[0] == "30dpd_6mob"


def test_only_numeric_text_becomes_a_number(spark):
    texts = ["10d", "10f", "0x1p3", "Infinity", "1,000", "", "10", " 10.7 ", "-1e1", "+.5", "NaN", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = rows.orderBy("i").select(whole_number(F.col("t")), amount(F.col("t"))).collect()
    assert [r[0] for r in found] == [None] * 6 + [10, 10, -10, 0, None, None]
    assert [str(r[1]) for r in found] == ["None"] * 6 + ["10.0", "10.699999809265137", "-10.0", "0.5", "nan", "None"]


def test_text_that_is_no_number_is_quarantined(spark):
    good = {c: "1" for c in SOURCE_COLUMNS} | {"loan_start_date": "2023-01-01", "snapshot_date": "2023-02-01"}
    rows = [good, good | {"tenure": "10d"}, good | {"loan_amt": "Infinity", "installment_num": "0x1p3"}]
    source = spark.createDataFrame([[r[c] for c in SOURCE_COLUMNS] for r in rows], ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    assert quarantine_rows(source).count() == 2
