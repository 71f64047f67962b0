"""Structured Streaming jobs over the readings feed and the landing folder."""
