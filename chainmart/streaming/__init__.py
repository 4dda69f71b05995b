"""Structured Streaming jobs: enrichment join, paced ingest, live rollups."""
