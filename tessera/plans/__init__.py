"""Workload plans: rental analytics, KPI reports, property and churn analytics.

Plan functions take DataFrames (already read with declared schemas) and
return lazy DataFrames; ``tessera.jobs`` binds them to Parquet folders.
"""
