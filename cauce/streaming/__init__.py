"""Structured Streaming jobs over arriving water-quality rows."""
