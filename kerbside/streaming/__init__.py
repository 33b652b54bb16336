"""Structured Streaming form of the order ingest."""
