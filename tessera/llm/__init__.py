"""Preparing text corpora for language-model training.

Each module holds one operator on DataFrames of documents, pages or
conversations; :mod:`tessera.llm.queries` binds them to a folder of Parquet
tables.
"""
