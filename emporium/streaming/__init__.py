"""Structured Streaming jobs over the event feeds."""
