"""Readers and writers for Parquet tables, relational databases and message topics."""
