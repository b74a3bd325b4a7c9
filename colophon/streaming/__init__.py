"""Structured Streaming ingestion of newly delivered export files."""
