"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

The data directory is treated as read-only. Queries that write output use a new path in the shared
scratch directory, so they act as dry runs of the jobs they call.
"""
