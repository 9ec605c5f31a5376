"""Data sources and storage: text files, Parquet tables and scratch space."""
