"""Named queries for collaborative filtering."""
