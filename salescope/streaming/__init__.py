"""Structured Streaming jobs over sale rows arriving by load batch."""
