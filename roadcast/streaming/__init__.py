"""Structured Streaming over the landing folder of weather readings."""
