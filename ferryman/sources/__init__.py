"""Scans and sinks: Parquet tables, header CSV exports, SQL tables and report datasets."""
