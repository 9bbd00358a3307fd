"""Parquet storage for tables and intermediate results on any Hadoop-compatible file system."""
