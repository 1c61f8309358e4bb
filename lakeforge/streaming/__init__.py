"""Structured Streaming jobs over change topics: log ingest, state upsert, deduplication, windowed counts."""
