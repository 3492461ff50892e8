"""Readers for the stored tables and the JSON payloads inside responses."""
