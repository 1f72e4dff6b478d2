"""Structured Streaming over the payload landing folder."""
