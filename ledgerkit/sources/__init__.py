"""Readers: Parquet tables, delimited text, JSON documents, landing lines."""
