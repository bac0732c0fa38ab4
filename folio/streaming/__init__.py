"""Structured Streaming jobs over delivered review lines."""
