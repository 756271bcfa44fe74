"""Batch jobs: each reads stored tables from a folder and returns its result."""
