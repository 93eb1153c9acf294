"""Named queries for business attributes."""
