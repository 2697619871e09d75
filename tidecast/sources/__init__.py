"""Readers with declared schemas and writers for Parquet and CSV."""
