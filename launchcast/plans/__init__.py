"""Jobs: read stored tables, run the operators, write results where a stage needs it.

Each job takes a ``SparkSession`` and the folder of stored tables, and returns a
DataFrame.
"""
