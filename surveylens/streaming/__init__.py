"""Structured Streaming jobs: running survey aggregates, request scoring and export ingest."""
