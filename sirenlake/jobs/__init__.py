"""Batch jobs that read and write tables at given paths. All jobs are safe to rerun."""
