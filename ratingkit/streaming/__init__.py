"""Structured Streaming versions of the ingest, counting and replay jobs."""
