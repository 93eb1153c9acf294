"""Named queries for model training, scoring and evaluation."""
