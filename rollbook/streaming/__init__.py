"""Structured Streaming jobs that update a store's tables with exactly-once semantics."""
