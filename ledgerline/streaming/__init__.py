"""Structured Streaming forms of the cleaning job and of daily revenue, over landed feed files."""
