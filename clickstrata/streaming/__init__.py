"""Structured Streaming jobs: landing, validation and running totals of arriving log rows."""
