"""Readers and writers at the edges: Parquet tables, JSON messages, CSV seeds."""
