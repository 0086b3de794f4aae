"""Structured Streaming jobs: ingest, sinks and stateful counts."""
