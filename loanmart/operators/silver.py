"""Silver: type the delivered text and add the delinquency measures.

All steps are column expressions over one row, so the whole layer is a single
narrow projection that Spark compiles into one whole-stage-codegen span; the
order of the steps matters and is kept here:

1. cast the eleven declared columns by name (unreadable text becomes NULL);
2. ``mob`` is the installment number;
3. ``installments_missed`` is arrears over the installment, rounded up;
4. every NULL or NaN in the nine numeric columns becomes 0;
5. ``first_missed_date`` and ``dpd`` follow from the filled values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanmart.functions.delinquency import days_past_due, first_missed_date, installments_missed
from loanmart.functions.parse import amount, iso_date, whole_number
from loanmart.sources.extract import SOURCE_COLUMNS

# Declared type of each source column in silver.
SILVER_TYPES = {
    "loan_id": "string",
    "Customer_ID": "string",
    "loan_start_date": "date",
    "tenure": "int",
    "installment_num": "int",
    "loan_amt": "float",
    "due_amt": "float",
    "paid_amt": "float",
    "overdue_amt": "float",
    "balance": "float",
    "snapshot_date": "date",
}

DERIVED_COLUMNS = ["mob", "installments_missed", "first_missed_date", "dpd"]
SILVER_COLUMNS = [*SOURCE_COLUMNS, *DERIVED_COLUMNS]
NUMERIC_COLUMNS = [
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "mob",
    "installments_missed",
]
SILVER_DDL = (
    "loan_id string, Customer_ID string, loan_start_date date, tenure int, "
    "installment_num int, loan_amt float, due_amt float, paid_amt float, "
    "overdue_amt float, balance float, snapshot_date date, mob int, "
    "installments_missed int, first_missed_date date, dpd int"
)


def typed_value(name: str, text: Column) -> Column:
    """Silver's cast of one source column from its delivered text."""
    kind = SILVER_TYPES[name]
    if kind == "date":
        return iso_date(text)
    if kind == "int":
        return whole_number(text)
    if kind == "float":
        return amount(text)
    return text


def enforce_schema(df: DataFrame) -> DataFrame:
    """Cast the declared columns by name; extra columns pass through unchanged.

    A declared column missing from the input is an error. Columns that are
    already typed (not text) are cast with ``try_cast`` instead.
    """
    missing = [c for c in SILVER_TYPES if c not in df.columns]
    if missing:
        raise ValueError(f"silver input lacks declared columns {missing}")
    casts = {}
    for name, kind in SILVER_TYPES.items():
        source = df.schema[name].dataType.simpleString()
        if source == "string":
            casts[name] = typed_value(name, F.col(name))
        elif source != kind:
            casts[name] = F.col(name).try_cast(kind)
    return df.withColumns(casts) if casts else df


def fill_numeric_nulls(df: DataFrame, columns=NUMERIC_COLUMNS) -> DataFrame:
    """Replace NULL and NaN with 0 in the given numeric columns; strings and dates stay."""
    fills = {}
    for name in columns:
        kind = df.schema[name].dataType.simpleString()
        if kind in ("float", "double"):
            fills[name] = F.coalesce(F.nanvl(F.col(name), F.lit(0.0)), F.lit(0.0)).cast(kind)
        else:
            fills[name] = F.coalesce(F.col(name), F.lit(0)).cast(kind)
    return df.withColumns(fills)


def to_silver(bronze: DataFrame) -> DataFrame:
    """Bronze text rows to silver: one output row per input row, repeats kept."""
    typed = enforce_schema(bronze)
    measured = typed.withColumns(
        {
            "mob": F.col("installment_num").cast("int"),
            "installments_missed": installments_missed(F.col("overdue_amt"), F.col("due_amt")),
        }
    )
    filled = fill_numeric_nulls(measured)
    with_date = filled.withColumn(
        "first_missed_date",
        first_missed_date(F.col("snapshot_date"), F.col("installments_missed")),
    )
    silver = with_date.withColumn(
        "dpd",
        days_past_due(F.col("overdue_amt"), F.col("snapshot_date"), F.col("first_missed_date")),
    )
    extras = [c for c in bronze.columns if c not in SILVER_COLUMNS]
    return silver.select(*SILVER_COLUMNS, *extras)
