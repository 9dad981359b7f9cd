"""Structured Streaming jobs: ingest, merge, running statistics and daily counts."""
