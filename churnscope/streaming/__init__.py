"""Structured Streaming jobs over the live activity log and delivered lines."""
