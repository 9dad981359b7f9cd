"""Readers: Parquet tables, raw '::' lines and zip archives."""
