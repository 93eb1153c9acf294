"""Named queries for the model's examples and features."""
