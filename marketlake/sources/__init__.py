"""Readers: the raw Parquet tables, CSV (plain and gzip), zipped CSV and lake categories."""
