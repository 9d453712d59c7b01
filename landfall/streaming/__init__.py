"""Structured Streaming jobs: the ingest service, its monitor, and related stateful jobs."""
