"""Structured Streaming jobs over landing folders and the event store."""
