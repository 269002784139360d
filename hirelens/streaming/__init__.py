"""Structured Streaming versions of the ingest and history jobs."""
