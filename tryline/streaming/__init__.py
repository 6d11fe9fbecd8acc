"""Structured Streaming variants of the season ingest."""
