"""Structured Streaming jobs over daily files arriving in a landing folder."""
