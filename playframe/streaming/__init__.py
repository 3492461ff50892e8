"""Structured Streaming jobs over the responses tables and the stores they write to."""
