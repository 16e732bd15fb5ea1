"""Incremental ingest of auction deliveries: upserts and Structured Streaming."""
