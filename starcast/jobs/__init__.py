"""Batch jobs that read inputs and publish tables or files under a given path."""
