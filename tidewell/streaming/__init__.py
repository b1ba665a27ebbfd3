"""Structured Streaming ingestion and idempotent batch merges."""
