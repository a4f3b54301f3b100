"""Data sources and sinks: CSV exports, Parquet datasets and stored tables."""
