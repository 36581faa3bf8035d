"""Structured Streaming jobs over the live report feed."""
