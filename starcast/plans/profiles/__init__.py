"""Named queries for user and business profiles."""
