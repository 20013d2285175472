"""Structured Streaming jobs: feed ingestion into current tables, feature maintenance and quality monitoring."""
