"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["lms_loan_daily", "lms_loan_updates", "label_definitions", "run_requests", "loan_payments"]


def data_dir(scale: str) -> str:
    """Folder of one delivery scale (sf0.001, sf0.01, sf0.1 or odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("i", int(v))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("s", str(v))


def _sort_key(row):
    return tuple(("f", round(x[1], 6)) if x[0] == "f" else x for x in row)


def _close(a, b):
    if a[0] == "f" or b[0] == "f":
        if a[0] in ("f", "i") and b[0] in ("f", "i"):
            x, y = float(a[1]), float(b[1])
            return math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6)
        return False
    return a == b


def assert_same_rows(spark_df, folder: str, sql: str, ordered: bool = False):
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    if not ordered:
        got.sort(key=_sort_key)
        exp.sort(key=_sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e)
        assert all(_close(a, b) for a, b in zip(g, e)), f"{g} != {e}"


def count_reads(df):
    """``df`` and an accumulator of how many of its rows have been read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def follow(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(follow, df.schema), read
