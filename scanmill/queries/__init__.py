"""Predefined queries over a dataset folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write output use a new work folder on shared storage. Where a result can be expressed in plain SQL,
the query is followed by reference SQL in DuckDB's dialect, and the tests compare the two results.
"""
