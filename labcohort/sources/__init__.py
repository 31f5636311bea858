"""Readers for laboratory tables in Parquet exports, a database or CSV charge files."""
