"""Data sources and sinks: Parquet tables, data lake objects, text files and databases."""
