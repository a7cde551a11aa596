"""Sequences of arrears states that loans pass through on their way to default."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanmart.operators.portfolio import loan_states
from loanmart.session import workspace

DEFAULTED = "90+"
SEPARATOR = " > "


def paths_to_default(silver: DataFrame) -> DataFrame:
    """The different sequences of states before a loan's first '90+', oldest first, with the loans that took them."""
    states = loan_states(silver)
    so_far = Window.partitionBy("loan_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    until = states.withColumn("defaults", F.count_if(F.col("bucket") == DEFAULTED).over(so_far))
    loans = until.groupBy("loan_id").agg(
        F.max("defaults").alias("defaults"),
        F.sort_array(F.collect_list(F.when(F.col("defaults") == 0, F.struct("snapshot_date", "bucket"))))["bucket"].alias("before"),
    )
    return loans.where("defaults > 0").groupBy("before").agg(F.count(F.lit(1)).alias("loans"))


def common_paths_to_default(silver: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Every pattern of states ending in '90+' that at least ``min_share`` of the paths to default contain.

    Patterns grow backwards from '90+', one state a step (PrefixSpan read from the end). What a path still offers is
    its part before the latest place where the pattern fits; paths that offer the same are counted together. Only patterns that are
    common enough grow further, since a longer one is never contained more often. A path is at most
    as long as the history has months, and so is the number of steps. Each step is written, so a lost executor
    costs one step.
    """
    spark, root = silver.sparkSession, workspace(silver.sparkSession, "paths-to-default")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{root}/{name}")

    paths = written(paths_to_default(silver), "paths")
    all_paths = paths.agg(F.coalesce(F.sum("loans"), F.lit(0))).first()[0]
    open_ends = paths.select(F.lit(DEFAULTED).alias("pattern"), F.lit(1).alias("length"), "before", "loans")
    found = []
    while True:
        level = written(open_ends.groupBy("pattern", "length", "before").agg(F.sum("loans").alias("loans")), f"step{len(found)}")
        common = level.groupBy("pattern", "length").agg(F.sum("loans").alias("loans")).where(F.col("loans") >= min_share * all_paths)
        found.append(written(common, f"common{len(found)}"))
        if found[-1].isEmpty():
            break
        grown = level.join(found[-1].select("pattern"), "pattern", "left_semi").select(
            "pattern", "length", "before", "loans", F.explode(F.array_distinct("before")).alias("state")
        )
        latest = F.size("before") - F.array_position(F.reverse("before"), F.col("state"))  # states before the latest such one
        open_ends = grown.select(
            F.concat_ws(SEPARATOR, "state", "pattern").alias("pattern"), (F.col("length") + 1).alias("length"),
            F.slice("before", F.lit(1), latest.cast("int")).alias("before"), "loans",
        )
    patterns = spark.read.schema(found[0].schema).parquet(*[f"{root}/common{i}" for i in range(len(found))])
    return patterns.select("pattern", "length", "loans", (F.col("loans") / F.lit(all_paths)).alias("share"))
