"""Structured Streaming ingestion of landed job-search responses."""
