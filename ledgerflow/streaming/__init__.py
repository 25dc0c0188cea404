"""Structured Streaming jobs: capture ingest, archive, upserts and live monitors."""
