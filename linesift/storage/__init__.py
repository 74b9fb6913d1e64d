"""Storage layer: the shared workspace, report files and restart-safe Parquet tables."""
