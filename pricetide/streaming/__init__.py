"""Structured Streaming jobs over arriving price quotes."""
