"""Streaming jobs. ``sql`` contains the DuckDB reference queries that the tests compare them against."""
