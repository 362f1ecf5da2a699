"""Structured Streaming jobs over landed view files."""
