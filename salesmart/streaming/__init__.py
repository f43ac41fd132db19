"""Structured Streaming jobs over arriving order-line files."""
