"""Named queries for contextual features: geographic, temporal, social and user preference."""
