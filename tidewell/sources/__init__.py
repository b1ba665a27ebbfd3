"""Readers and writers: CSV, JSON Lines, JDBC, Parquet caches, generators."""
