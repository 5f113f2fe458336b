"""Readers: parquet source tables, JDBC tables, dated JSON extracts and CSV snapshots."""
