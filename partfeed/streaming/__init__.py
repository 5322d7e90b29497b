"""Structured Streaming jobs over text files arriving in a watched folder."""

__all__ = [
]
