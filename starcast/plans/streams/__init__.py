"""Named queries that run a streaming job until all available input is processed."""
