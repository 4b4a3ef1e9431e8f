"""Structured Streaming versions of the star marts and of page ingest."""
