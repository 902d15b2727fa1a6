"""Structured Streaming jobs over the raw export."""
