"""Structured Streaming jobs: incremental ingest and decoding with restartable progress."""
