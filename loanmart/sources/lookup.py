"""A loan history laid out for finding single loans."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

ROW_GROUP_BYTES = 16 * 2**20


def write_loan_history(silver: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES) -> None:
    """Store silver sorted by loan, with a Bloom filter of the loans in every row group.

    A loan's months then lie together in one or two row groups; the others are left unread,
    because their smallest and greatest loan_id, or their filter, rule the loan out.
    """
    (
        silver.repartitionByRange("loan_id").sortWithinPartitions("loan_id", "snapshot_date")
        .write.mode("overwrite")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.bloom.filter.enabled#loan_id", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .parquet(path)
    )


def read_loans(spark: SparkSession, path: str, loan_ids: Iterable[str]) -> DataFrame:
    """All months of the named loans, repeats kept; ids are compared as exact text and unknown ones give no rows."""
    history = spark.read.parquet(path)
    return history.where(history["loan_id"].isin(sorted(set(loan_ids))))
