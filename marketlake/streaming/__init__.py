"""Structured Streaming jobs over arriving extract files."""
