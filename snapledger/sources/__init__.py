"""Data sources and sinks: CSV files, Parquet datasets, the change log and the store."""
