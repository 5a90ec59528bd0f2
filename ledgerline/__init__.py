"""Validate, load and report on transaction feeds with Spark.

Raw transaction lines are checked and normalised, split into clean and
rejected sets stamped with a run id, appended to two stored tables so that
replays add nothing, and summarised by reports.  Every step is a function
from DataFrames to DataFrames built from Spark's own operators, so Catalyst
plans it and the work spreads over the cluster.
"""

__all__ = ["schema"]
