"""Data sources and sinks: raw directories, Parquet tables and the catalog."""
