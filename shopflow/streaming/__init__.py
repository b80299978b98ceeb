"""Structured Streaming jobs over the span log."""
