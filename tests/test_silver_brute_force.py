"""Silver rules against a plain-Python version of the same per-row rules, on generated rows."""

import calendar
import datetime as dt
import math
import random
import re

import numpy as np

from loanmart.operators.silver import to_silver
from loanmart.sources.extract import SOURCE_COLUMNS

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
NUMBER = re.compile(r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$")


def iso_date(text):
    if text is None or not ISO.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def whole(text):
    if text is None or not NUMBER.match(text):
        return None
    value = float(text)
    out = math.trunc(value)
    return out if -(2**31) <= out < 2**31 else None


def amount(text):
    if text is None:
        return None
    if text.strip().lower() == "nan":
        return float("nan")
    if not NUMBER.match(text):
        return None
    return float(np.float32(float(text)))


def fill(v):
    return 0 if v is None or (isinstance(v, float) and math.isnan(v)) else v


def months_back(day, n):
    total = day.year * 12 + (day.month - 1) - n
    year, month = divmod(total, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def expected(row):
    inst = whole(row["installment_num"])
    due, overdue = amount(row["due_amt"]), amount(row["overdue_amt"])
    snap = iso_date(row["snapshot_date"])
    missed = None
    if due is not None and overdue is not None and due != 0:
        ratio = overdue / due
        missed = 0 if math.isnan(ratio) else math.ceil(ratio)
        if not (-(2**31) <= missed < 2**31):
            missed = None
    missed = fill(missed)
    overdue_f = fill(overdue)
    first = months_back(snap, missed) if snap is not None and missed > 0 else None
    if overdue_f > 0:
        dpd = (snap - first).days if snap is not None and first is not None else None
    else:
        dpd = 0
    return (fill(inst), missed, first, dpd)


def _rows(n, seed=20240601):
    rng = random.Random(seed)
    days = [dt.date(2022, 1, 1) + dt.timedelta(days=i) for i in range(0, 1100, 7)]
    days += [dt.date(y, m, calendar.monthrange(y, m)[1]) for y in (2023, 2024) for m in range(1, 13)]
    snaps = [d.isoformat() for d in days] + ["2/1/2023", None, "2023-02-30", "2023-1-1"]
    insts = ["0", "3", "6", "6.0", "10.7", "n/a", None, "-2", "24"]

    def money():
        pick = rng.random()
        if pick < 0.05:
            return None
        if pick < 0.08:
            return "NaN"
        if pick < 0.12:
            return "0"
        if pick < 0.14:
            return "bad"
        return f"{rng.choice([-1, 1, 1, 1]) * rng.randint(0, 500000) / 100:.2f}"

    out = []
    for i in range(n):
        out.append(
            {
                "loan_id": f"L{i}",
                "Customer_ID": "C",
                "loan_start_date": "2022-01-01",
                "tenure": "12",
                "installment_num": rng.choice(insts),
                "loan_amt": "1000.00",
                "due_amt": money(),
                "paid_amt": "0",
                "overdue_amt": money(),
                "balance": "0",
                "snapshot_date": rng.choice(snaps),
            }
        )
    return out


def test_silver_matches_row_rules(spark):
    rows = _rows(4000)
    df = spark.createDataFrame([tuple(r[c] for c in SOURCE_COLUMNS) for r in rows], ", ".join(f"{c} string" for c in SOURCE_COLUMNS))
    got = {r.loan_id: (r.mob, r.installments_missed, r.first_missed_date, r.dpd) for r in to_silver(df).collect()}
    mismatches = [(r, got[r["loan_id"]], expected(r)) for r in rows if got[r["loan_id"]] != expected(r)]
    assert not mismatches, mismatches[:5]
