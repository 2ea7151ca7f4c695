"""Structured Streaming jobs: keyed upserts, running per-day aggregates and exactly-once landing."""
