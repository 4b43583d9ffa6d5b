"""Structured Streaming jobs: landed-file ingest and per-cycle aggregates."""
