"""Structured Streaming jobs: restartable ingest and incremental rollups."""
