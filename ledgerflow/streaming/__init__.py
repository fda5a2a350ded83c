"""Structured Streaming jobs over the message log and the head feed."""
