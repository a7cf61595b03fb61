"""Readers and writers for topics, lake tables and CSV/JSON files. Paths are Hadoop URIs."""
