"""Structured Streaming jobs that keep fixture state and statistics current."""
