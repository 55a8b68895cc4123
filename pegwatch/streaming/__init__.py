"""Structured Streaming jobs over landed readings and ticks."""
