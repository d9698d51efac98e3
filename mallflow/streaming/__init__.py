"""Structured Streaming jobs over the position topic and the profile change feed."""
