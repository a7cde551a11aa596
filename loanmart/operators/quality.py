"""Data-quality checks on the delivered extract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions.parse import is_nan_text
from loanmart.operators.silver import SILVER_TYPES, typed_value
from loanmart.sources.extract import SOURCE_COLUMNS

AMOUNT_COLUMNS = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]


def bad_value(name: str):
    """True when the column's text cannot be typed by silver's rules.

    A non-NULL value whose cast is NULL is bad, as is an amount spelled NaN;
    snapshot_date is also bad when NULL. Keys are never bad.
    """
    text = F.col(name)
    if SILVER_TYPES[name] == "string":
        return F.lit(False)
    bad = text.isNotNull() & typed_value(name, text).isNull()
    if name in AMOUNT_COLUMNS:
        bad = bad | (text.isNotNull() & is_nan_text(text))
    if name == "snapshot_date":
        bad = bad | text.isNull()
    return F.coalesce(bad, F.lit(False))


def quarantine_rows(extract: DataFrame) -> DataFrame:
    """Extract rows with at least one untypable value, naming the bad columns in source order."""
    flags = F.array(*[F.when(bad_value(c), F.lit(c)) for c in SOURCE_COLUMNS])
    named = extract.select(*SOURCE_COLUMNS, F.filter(flags, lambda x: x.isNotNull()).alias("bad_columns"))
    return named.where(F.size("bad_columns") > 0)


def row_fingerprint(columns) -> Column:
    """A 96-bit fingerprint of a row's values, NULLs included and positions respected.

    Spark's hash functions skip NULL inputs, so each column's NULL flag is
    hashed alongside the values; two independent hashes make a collision
    between two different versions of one loan snapshot practically
    impossible.
    """
    parts = [F.col(c) for c in columns] + [F.col(c).isNull() for c in columns]
    return F.struct(F.xxhash64(*parts).alias("h64"), F.hash(*parts).alias("h32"))


def duplicate_snapshot_report(extract: DataFrame) -> DataFrame:
    """(loan_id, snapshot_date text) groups delivered more than once, with their distinct versions.

    Each row is reduced to its key and a fingerprint of all eleven columns
    before anything moves, so the shuffle carries three narrow columns rather
    than whole rows; copies combine on each task first (NULLs compare equal
    in a grouping). Versions are then counted per pair.
    """
    keyed = extract.select("loan_id", "snapshot_date", row_fingerprint(SOURCE_COLUMNS).alias("fp"))
    versions = keyed.groupBy("loan_id", "snapshot_date", "fp").agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("loan_id", "snapshot_date")
        .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .where(F.col("rows") > 1)
    )


def customer_id_variants(extract: DataFrame) -> DataFrame:
    """Borrower keys written in several ways that differ only in case or surrounding white space."""
    ids = extract.where(F.col("Customer_ID").isNotNull()).select(
        F.lower(F.regexp_replace("Customer_ID", r"^\s+|\s+$", "")).alias("normal_id"),
        F.col("Customer_ID").alias("raw_id"),
    )
    per_raw = ids.groupBy("normal_id", "raw_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_raw.groupBy("normal_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("rows").cast("long").alias("rows"))
        .where(F.col("variants") >= 2)
    )
