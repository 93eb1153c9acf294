"""Named queries for check-ins, photos, tips and reviews."""
