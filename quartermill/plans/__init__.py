"""Batch jobs.

Each job takes a SparkSession and ``landing``, the input table directory, and returns a DataFrame. Jobs that
write tables also take ``store``, the output directory, which defaults to a new scratch directory.
``sql`` contains the DuckDB reference queries that the tests compare job results against.
"""
