"""Readers and writers: Parquet folders, catalog tables, tab-separated text and JDBC."""
