"""Named queries for incremental ingestion of records and pairs."""
