"""Structured Streaming jobs over the purchases feed."""
