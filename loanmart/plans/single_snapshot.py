"""Command-line job: land or refresh one snapshot date of the extract in a bronze store.

    spark-submit --py-files loanmart.zip loanmart/plans/single_snapshot.py --snapshotdate 2023-03-31 \\
        --source /data/lms_loan_daily.parquet --store /lake/datamart

Any calendar date is accepted, not only month starts. The date is checked
before a session starts, so a malformed argument writes nothing. Other dates
already in the store are untouched, and running the job twice with the same
date and source leaves the same store.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from loanmart.functions.calendar import parse_date_argument
from loanmart.plans.medallion import MedallionStores, bronze_ingest
from loanmart.sources.extract import read_delivery


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Land one snapshot date of the loan extract in bronze.")
    parser.add_argument("--snapshotdate", required=True, help="snapshot date, YYYY-MM-DD")
    parser.add_argument("--source", required=True, help="path of the delivered extract (headed .csv or Parquet text table)")
    parser.add_argument("--store", required=True, help="root folder of the layer stores")
    parser.add_argument("--bronze-format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)
    try:
        parse_date_argument(args.snapshotdate)
    except ValueError as err:
        parser.error(str(err))
    return args


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Land the date and return the number of rows now stored for it."""
    stores = MedallionStores(spark, args.store, bronze_format=args.bronze_format)
    landed = bronze_ingest(spark, read_delivery(spark, args.source), stores, args.snapshotdate)
    return landed.count()


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"bronze-snapshot-{args.snapshotdate}").getOrCreate()
    try:
        rows = run(spark, args)
        print(f"landed {rows} rows for {args.snapshotdate} in {args.store}")
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
