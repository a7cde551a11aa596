"""Default-label expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def default_flag(dpd: Column, threshold: int | Column) -> Column:
    """1 when days past due reach the threshold, else 0; a NULL dpd gives 0, never NULL."""
    return F.when(dpd >= threshold, F.lit(1)).otherwise(F.lit(0)).cast("int")


def label_definition_name(dpd: int, mob: int) -> str:
    """The tag stored with each label, such as ``30dpd_6mob``."""
    return f"{int(dpd)}dpd_{int(mob)}mob"


def label_definition_column(dpd: Column, mob: Column) -> Column:
    """The same tag built per row from definition columns."""
    return F.concat(dpd.cast("string"), F.lit("dpd_"), mob.cast("string"), F.lit("mob"))
