"""Incremental maintenance of stored tables."""
