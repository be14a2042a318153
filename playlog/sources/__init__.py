"""Readers and writers for raw API responses, CSV, JSON, Parquet tables and databases."""
