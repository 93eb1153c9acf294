"""Named queries for input data quality."""
