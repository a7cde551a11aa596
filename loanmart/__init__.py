"""loanmart: a Spark-native medallion pipeline and analytics for monthly loan snapshots.

Raw extract rows land in a bronze store, are typed and given delinquency
measures in a silver store, and are labelled good or bad in gold label
stores. Reports (bad-rate curves, roll rates, exposure, data quality) read
the stores; streaming jobs keep them current from the update feed.
"""

__version__ = "0.1.0"
