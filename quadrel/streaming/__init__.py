"""Structured Streaming jobs over arriving enrollment files."""
