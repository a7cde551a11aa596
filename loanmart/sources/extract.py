"""Readers for the loan-management system's deliveries.

The extract and the update feed arrive as text exactly as the source system
wrote it; nothing is typed here, so every value can still be audited in bronze.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The extract's eleven columns, in the order the source system delivers them.
SOURCE_COLUMNS = [
    "loan_id",
    "Customer_ID",
    "loan_start_date",
    "tenure",
    "installment_num",
    "loan_amt",
    "due_amt",
    "paid_amt",
    "overdue_amt",
    "balance",
    "snapshot_date",
]

SOURCE_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in SOURCE_COLUMNS])

UPDATE_COLUMNS = ["update_id", "received_at", *SOURCE_COLUMNS]

UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        *SOURCE_SCHEMA.fields,
    ]
)


def table_path(root: str, name: str) -> str:
    """Location of a delivered table ``name`` under a delivery folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def changed_at(spark: SparkSession, path: str) -> int:
    """When a file or folder last changed, in milliseconds, in whatever store Spark reads it from."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).getModificationTime()


def content_key(rows: DataFrame) -> str:
    """Names what a DataFrame gives now: its steps, its files and when they last changed.

    One that reads no files is named by a hash over its rows, which takes a pass over them.
    """
    files = [unquote(path) for path in rows.inputFiles()]
    if not files:
        total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
        return "|".join(map(str, [*rows.columns, *rows.agg(F.count(F.lit(1)), total).first()]))
    listed = rows.sparkSession.read.format("binaryFile").load(files)
    stamp = listed.agg(F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()[0]
    return f"{stamp}|{rows._jdf.queryExecution().analyzed().canonicalized().toString()}"


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """The monthly extract as delivered text (a Parquet table of string columns).

    Source columns come first in delivery order; any extra delivered column
    follows unchanged.
    """
    return _in_order(spark.read.parquet(path), path)


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """The extract as text from a headed CSV file (a path ending in ``.csv``) or a Parquet table."""
    if path.rstrip("/").endswith(".csv"):
        return _in_order(read_source_csv(spark, path, infer_schema=False), path)
    return read_extract(spark, path)


def _in_order(df: DataFrame, path: str) -> DataFrame:
    missing = [c for c in SOURCE_COLUMNS if c not in df.columns]
    if missing:
        raise ValueError(f"extract at {path} lacks columns {missing}")
    extras = [c for c in df.columns if c not in SOURCE_COLUMNS]
    return df.select(*SOURCE_COLUMNS, *extras)


def read_source_csv(spark: SparkSession, path: str, infer_schema: bool = True) -> DataFrame:
    """Read a headed CSV extract, letting Spark infer column types from the text.

    Inference costs an extra pass over the file and turns all-digit keys such
    as ``007`` into numbers; the medallion jobs therefore read text and type
    once in silver. This reader is kept for ad-hoc inspection of a raw file.
    """
    return (
        spark.read.option("header", True)
        .option("inferSchema", infer_schema)
        .option("escape", '"')
        .csv(path)
    )


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """The update feed: restatements and new snapshots, one message per row."""
    return spark.read.parquet(path).select(*UPDATE_COLUMNS)


def read_label_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Label definitions: (label_def_id, dpd threshold, mob, note)."""
    return spark.read.parquet(path).select("label_def_id", "dpd", "mob", "note")


def read_run_requests(spark: SparkSession, path: str) -> DataFrame:
    """Requested job runs as typed by their requesters."""
    return spark.read.parquet(path).select(
        "request_id", "requested_at", "job", "start_date", "end_date", "label_def_id"
    )
