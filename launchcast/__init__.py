"""Launch-window forecasting on Spark.

Turns a daily top-N chart of entities with a launch date (films by default) into one
row per entity with early-window features and a lifetime-total label, trains and
scores a forecasting network, and reports on hyperparameter searches, all as Spark
DataFrame jobs.
"""

__version__ = "0.1.0"
