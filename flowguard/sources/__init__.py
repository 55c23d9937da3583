"""Readers and writers for Parquet tables, CSV files and text files, plus ad-hoc query helpers."""
