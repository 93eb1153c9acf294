"""Schema definitions, readers for raw files and Parquet tables, and sinks."""
