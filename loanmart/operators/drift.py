"""How monthly deliveries move away from earlier ones: the loan mix and the columns themselves."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanmart.functions.parse import ISO_DAY_PATTERN, is_nan_text, iso_date

CHARACTERISTICS = ("loan_amt", "tenure", "mob", "balance")
BINS = 10
EMPTY_SHARE = 0.0001  # stands for the share of an empty bin, whose logarithm has no value

WHOLE_PATTERN = r"^-?(0|[1-9][0-9]*)\z"
DECIMAL_PATTERN = r"^-?(0|[1-9][0-9]*)\.[0-9]+\z"


def _values(silver: DataFrame, characteristics: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("characteristic"), F.col(c).cast("double").alias("value")) for c in characteristics])
    return silver.select("snapshot_date", F.inline(pairs))


def _cuts(base: DataFrame, characteristics: Sequence[str]) -> DataFrame:
    """Per characteristic, the base's tenths: the smallest values with at least k tenths of the rows at or below them.

    Equal values are counted first, so what is put in order is one row for each different value.
    """
    counts = _values(base, characteristics).groupBy("characteristic", "value").count()
    upward = Window.partitionBy("characteristic").orderBy("value")
    all_rows = F.sum("count").over(Window.partitionBy("characteristic"))
    placed = counts.withColumns({"upto": F.sum("count").over(upward), "rows": all_rows})
    # A value is a cut when a further whole number of tenths, up to 9, is reached there.
    reached = F.expr(f"least({BINS} * upto div rows, {BINS - 1}) > {BINS} * (upto - count) div rows")
    return placed.where(reached).groupBy("characteristic").agg(F.sort_array(F.collect_list("value")).alias("cuts"))


def portfolio_drift(silver: DataFrame, base_date: dt.date, characteristics: Sequence[str] = CHARACTERISTICS) -> DataFrame:
    """Population stability index of every month against ``base_date``, per characteristic.

    The base month's tenths are the bins; equal cuts count once and the last bin is open. The index adds up
    (q - p) * ln(q / p) over the bins, where p and q are the shares of the base and of the month. Without rows on the
    base date there is no output.
    """
    cuts = F.broadcast(_cuts(silver.where(F.col("snapshot_date") == F.lit(base_date)), characteristics))  # one row per characteristic
    below = F.size(F.filter("cuts", lambda cut: cut < F.col("value")))
    binned = _values(silver, characteristics).join(cuts, "characteristic").groupBy("snapshot_date", "characteristic", "cuts", below.alias("bin")).count()
    months = binned.groupBy("snapshot_date", "characteristic", "cuts").agg(
        F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias("bins"), F.sum("count").alias("rows")
    )
    base = months.where(F.col("snapshot_date") == F.lit(base_date)).select("characteristic", F.col("bins").alias("base_bins"), F.col("rows").alias("base_rows"))

    def share(bins: str, rows: str, number: Column) -> Column:
        found = F.coalesce(F.try_element_at(F.col(bins), number), F.lit(0))
        return F.when(found > 0, found / F.col(rows)).otherwise(EMPTY_SHARE)

    def term(number: Column) -> Column:
        p, q = share("base_bins", "base_rows", number), share("bins", "rows", number)
        return (q - p) * F.log(q / p)

    index = F.aggregate(F.sequence(F.lit(0), F.size("cuts")), F.lit(0.0), lambda total, number: total + term(number))
    return months.join(F.broadcast(base), "characteristic").select("snapshot_date", "characteristic", index.alias("stability_index"))


def value_kind(text: Column) -> Column:
    """What a delivered text looks like, spaces around it ignored: integer, decimal, date or text; NULL if NULL."""
    bare = F.trim(text)
    return (
        F.when(bare.isNull(), None)
        .when(bare.rlike(WHOLE_PATTERN), "integer")
        .when(bare.rlike(DECIMAL_PATTERN) | is_nan_text(bare), "decimal")
        .when(bare.rlike(ISO_DAY_PATTERN) & iso_date(bare).isNotNull(), "date")
        .otherwise("text")
    )


def schema_drift(bronze: DataFrame) -> DataFrame:
    """Per snapshot date and column of the extract: the kinds of its values, its type, and what changed since the date before.

    Every column that was delivered counts, the usual and the unexpected. One aggregation by date over all columns at once;
    what follows has one row for each date and column.
    """
    columns = [c for c in bronze.columns if c != "snapshot_date"]
    kinds = ("integer", "decimal", "date", "text")
    seen = bronze.select("snapshot_date", *[value_kind(F.col(f"`{c}`").cast("string")).alias(f"kind{i}") for i, c in enumerate(columns)])
    counted = seen.groupBy("snapshot_date").agg(*[
        F.struct(F.lit(c).alias("column_name"), *[F.count_if(F.col(f"kind{i}") == kind).alias(f"{kind}s") for kind in kinds]).alias(f"kind{i}")
        for i, c in enumerate(columns)
    ])
    rows = counted.select(F.col("snapshot_date").cast("date").alias("snapshot_date"), F.inline(F.array(*[f"kind{i}" for i in range(len(columns))])))
    only = lambda *allowed: sum((F.col(f"{kind}s") for kind in kinds if kind not in allowed), F.lit(0)) == 0
    kind = F.when(only(), "empty").when(only("integer"), "integer").when(only("integer", "decimal"), "decimal").when(only("date"), "date").otherwise("text")
    before = F.lag("type").over(Window.partitionBy("column_name").orderBy("snapshot_date"))
    change = (
        F.when(F.col("before").isNull(), "first").when(F.col("before") == F.col("type"), "same")
        .when(F.col("before") == "empty", "appeared").when(F.col("type") == "empty", "vanished").otherwise("retyped")
    )
    return rows.withColumn("type", kind).withColumn("before", before).select(
        "snapshot_date", "column_name", "type", change.alias("change"), *[f"{kind}s" for kind in kinds]
    )
