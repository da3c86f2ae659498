"""Batch jobs: read inputs, run the transforms, store committed tables."""
