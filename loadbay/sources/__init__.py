"""Readers and writers: delimited files, Parquet datasets, catalog tables and SQL databases."""
