"""Readers and writers: Parquet tables, landed text, search responses."""
