"""Structured Streaming jobs that keep the wide table and its summaries current."""
