"""Run requests: argument checks and the snapshot dates each valid request covers.

Requests are data, so they are validated with column expressions; a request
is rejected here, before any loan data is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.calendar import date_token, month_start_sequence, months_between_starts
from loanmart.functions.parse import loose_date


def dispatch_requests(requests: DataFrame, definitions: DataFrame) -> DataFrame:
    """Status of every request and, for valid ones, its first date, date count and token.

    status is 'invalid_date' when the start date (or a backfill's end date) is
    NULL or not a real ``YYYY-M-D`` date, else 'unknown_label_definition' when
    the named definition does not exist, else 'ok'.
    """
    start = loose_date(F.col("start_date"))
    end = loose_date(F.col("end_date"))
    is_backfill = F.col("job") == "backfill"
    dated = requests.withColumns(
        {
            "_start": start,
            "_end": end,
            "_dates_ok": start.isNotNull() & (~is_backfill | end.isNotNull()),
        }
    )
    defs = definitions.select(F.col("label_def_id").alias("_def_id")).distinct()
    joined = dated.join(defs, dated["label_def_id"] == defs["_def_id"], "left")
    status = (
        F.when(~F.col("_dates_ok"), "invalid_date")
        .when(F.col("label_def_id").isNotNull() & F.col("_def_id").isNull(), "unknown_label_definition")
        .otherwise("ok")
    )
    first = F.when(is_backfill, F.trunc("_start", "month")).otherwise(F.col("_start"))
    n_dates = F.when(is_backfill, months_between_starts(first, F.col("_end"))).otherwise(F.lit(1))
    ok = F.col("status") == "ok"
    return joined.withColumn("status", status).select(
        "request_id",
        "requested_at",
        "job",
        "label_def_id",
        "status",
        F.when(ok, first).alias("first_date"),
        F.when(ok, F.col("_end")).alias("last_date"),
        F.when(ok, n_dates).cast("int").alias("n_dates"),
        F.when(ok, date_token(first)).alias("date_token"),
    )


def request_calendar(requests: DataFrame) -> DataFrame:
    """One row per valid backfill request and month start it covers (none when start > end)."""
    start = loose_date(F.col("start_date"))
    end = loose_date(F.col("end_date"))
    valid = requests.where((F.col("job") == "backfill") & start.isNotNull() & end.isNotNull())
    return valid.select(
        "request_id",
        F.explode(month_start_sequence(F.trunc(start, "month"), end)).alias("snapshot_date"),
    )
