"""Structured Streaming jobs for ingestion, reporting and scoring, with exactly-once output."""
