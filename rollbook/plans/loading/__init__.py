"""Data ingestion into a store: full rebuilds, inserts, text imports and encryption."""
