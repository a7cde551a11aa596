"""Gold: point-in-time default labels taken at one month on book."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmart.functions.labels import default_flag, label_definition_column, label_definition_name

GOLD_COLUMNS = ["loan_id", "Customer_ID", "label", "label_def", "snapshot_date"]
GOLD_DDL = "loan_id string, Customer_ID string, label int, label_def string, snapshot_date date"


def label_rows(silver: DataFrame, dpd: int, mob: int, *kept: str) -> DataFrame:
    """Label every silver row sitting at month on book ``mob``.

    label = 1 when dpd >= ``dpd`` (NULL dpd gives 0). A loan that was late and
    has caught up is good at that date. Repeated rows stay repeated. Columns named
    in ``kept`` stay beside the label.
    """
    return silver.where(F.col("mob") == F.lit(mob)).select(
        "loan_id",
        "Customer_ID",
        default_flag(F.col("dpd"), F.lit(dpd)).alias("label"),
        F.lit(label_definition_name(dpd, mob)).alias("label_def"),
        "snapshot_date",
        *kept,
    )


def label_rows_for_definitions(silver: DataFrame, definitions: DataFrame) -> DataFrame:
    """Label silver under many definitions in one pass.

    Each silver row meets the definitions that take their label at its mob
    (an equi-join on mob).
    Output: label_def_id plus the gold columns.
    """
    defs = definitions.select(
        "label_def_id",
        F.col("dpd").alias("def_dpd"),
        F.col("mob").alias("def_mob"),
    )
    joined = silver.join(defs, silver["mob"] == defs["def_mob"], "inner")
    return joined.select(
        "label_def_id",
        "loan_id",
        "Customer_ID",
        default_flag(F.col("dpd"), F.col("def_dpd")).alias("label"),
        label_definition_column(F.col("def_dpd"), F.col("def_mob")).alias("label_def"),
        "snapshot_date",
    )
