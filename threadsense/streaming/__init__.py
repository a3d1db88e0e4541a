"""Structured Streaming jobs over the raw comment feed."""
