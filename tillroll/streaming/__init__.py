"""Structured Streaming jobs over the stock movement feed and sales changes."""
