"""Incremental ingest of newly landed files and running counts, with Structured Streaming."""
