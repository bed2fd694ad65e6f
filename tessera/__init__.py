"""tessera: DataFrame operators and analytics jobs for rental, property and subscriber tables.

Every operator takes and returns Spark DataFrames and stays lazy; the jobs in
``tessera.jobs`` read the raw Parquet exports from a folder and compose the
operators into reports.
"""

__version__ = "0.1.0"
