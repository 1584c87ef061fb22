"""Structured Streaming jobs over landed files and the message feed."""
