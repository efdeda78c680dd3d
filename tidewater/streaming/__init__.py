"""Structured Streaming queries and the helpers that run them to completion."""
