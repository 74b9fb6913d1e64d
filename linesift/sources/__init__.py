"""Data sources: loaded Parquet tables, dataset folders and raw switch files."""
