"""Runnable jobs: each reads the raw exports under ``base_dir`` and returns a DataFrame.

Every job has the signature ``job(spark, base_dir)`` with its parameters as
keyword defaults, so a scheduler can call any of them the same way.
"""
