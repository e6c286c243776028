"""Readers and writers for Parquet tables, CSV files, incoming files and published results."""
