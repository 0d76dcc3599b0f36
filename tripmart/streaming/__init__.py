"""Structured Streaming versions of ingestion, running reports and request scoring."""
