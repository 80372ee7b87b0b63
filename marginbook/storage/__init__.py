"""Parquet tables with atomic commits, which Spark's built-in Parquet writer does not provide."""
