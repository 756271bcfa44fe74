"""Structured Streaming jobs: archive, window statistics, dedupe, counts, alerts."""
