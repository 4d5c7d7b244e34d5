"""Structured Streaming jobs over arriving payments."""
