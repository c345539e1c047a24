"""Structured Streaming jobs over arriving sales lines."""
