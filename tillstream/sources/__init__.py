"""Data sources and sinks: schemas, Parquet tables, CSV files, replays and result tables."""
