"""Ingestion of cleaned files into the staging table, and data quality checks on it."""
