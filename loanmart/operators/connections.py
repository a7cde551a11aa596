"""Borrowers connected through shared loans, and what each group of them owes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.names import borrower_names
from loanmart.session import workspace


def _hand_over(links: DataFrame) -> DataFrame:
    """For links (a, b) with a > b: link every ``a`` and its other ends to the smallest end that it knows."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.unionByName(least.withColumnRenamed("least", "b")).where("a <> b")


def connected_groups(links: DataFrame) -> DataFrame:
    """(member, group_id) of everything that links (a, b) connect; a group is named by its smallest member.

    Repeats two steps until no link changes: larger neighbours are handed over to the smallest
    one known, then smaller ones. There are never more links than at first, so a member with
    very many neighbours costs no more than they do. Each round is written to the shared
    folder; the number of rounds grows slowly with the length of the longest chain.
    """
    spark = links.sparkSession
    links, before = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), None
    while True:
        folder = workspace(spark, "links")
        links.write.parquet(folder)
        links = spark.read.parquet(folder)
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("member"), F.col("b").alias("group_id"))
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        up = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = _hand_over(up).distinct()


def _borrowers_by_loan(silver: DataFrame) -> DataFrame:
    """(loan_id, borrowers) with the sorted names of each loan that names somebody on any date.

    Written to the shared folder: links, group sizes and balances all start from it, and the
    history of every month is gathered by loan only once.
    """
    spark, folder = silver.sparkSession, workspace(silver.sparkSession, "loan-borrowers")
    named = silver.select("loan_id", F.explode(borrower_names(F.col("Customer_ID"))).alias("borrower"))
    # By loan alone, so that both steps share one shuffle.
    once = named.repartition("loan_id").distinct()
    once.groupBy("loan_id").agg(F.sort_array(F.collect_list("borrower")).alias("borrowers")).write.parquet(folder)
    return spark.read.schema("loan_id string, borrowers array<string>").parquet(folder)


def connected_borrower_exposure(silver: DataFrame, date: dt.date) -> DataFrame:
    """Loans and balance on ``date`` of every group of borrowers connected through loans on any date.

    A loan's greatest balance on the date counts where it is repeated. Loans that name nobody
    on any date are left out, and so are groups without a loan on ``date``.
    """
    loans = _borrowers_by_loan(silver)
    first = loans.select("loan_id", F.col("borrowers")[0].alias("first"))
    links = loans.where(F.size("borrowers") > 1).select(F.explode("borrowers").alias("a"), F.col("borrowers")[0].alias("b"))
    groups = connected_groups(links)

    def grouped(rows: DataFrame, name: str) -> DataFrame:
        # Most borrowers share no loan; each of them is a group of one.
        found = rows.join(groups.withColumnRenamed("member", name), name, "left")
        return found.withColumn("group_id", F.coalesce("group_id", name))

    named = loans.select(F.explode("borrowers").alias("borrower")).distinct()
    members = grouped(named, "borrower").groupBy("group_id").agg(F.count(F.lit(1)).alias("borrowers"))
    owed = silver.where(F.col("snapshot_date") == F.lit(date)).groupBy("loan_id").agg(F.max("balance").cast("double").alias("balance"))
    exposure = grouped(owed.join(first, "loan_id"), "first").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("balance").alias("balance")
    )
    return exposure.join(members, "group_id").select("group_id", "borrowers", "loans", "balance")
