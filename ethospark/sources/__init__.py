"""Readers and writers: table scans with fixed schemas, ingest jobs and sinks."""
