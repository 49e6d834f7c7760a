"""Predefined jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write tables also take a :class:`~pathcredit.sources.warehouse.Warehouse`. It defaults to
an empty warehouse in the cluster's shared scratch directory.

A job module's companion ``_sql`` module defines its expected results as DuckDB reference queries.
The tests compare the two.
"""
