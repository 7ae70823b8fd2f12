"""Readers and writers: stored Parquet tables, raw dump text, JDBC."""
