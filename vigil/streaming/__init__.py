"""Structured Streaming over a landing folder of raw JSON check files."""
