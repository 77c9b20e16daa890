"""Structured Streaming jobs over the capture topic."""
