"""Batch jobs: entry points that read inputs, run operators and save their results in a folder."""
