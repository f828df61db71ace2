"""Structured Streaming jobs over arriving sale records."""
