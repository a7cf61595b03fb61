"""Structured Streaming jobs for raw ingestion and live dispatch tables."""
