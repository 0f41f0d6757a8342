"""Batch jobs that compose operators and handle table reads and writes."""
