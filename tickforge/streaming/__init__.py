"""Structured Streaming jobs over landed message files or a message stream."""
