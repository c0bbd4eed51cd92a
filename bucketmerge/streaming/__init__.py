"""Structured Streaming jobs over a landing folder of change-feed files."""
