"""Readers for tables, directories, HTML and CSV text, and the Parquet tables that jobs write."""
