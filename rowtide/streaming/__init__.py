"""Continuous forms of the data products, on Structured Streaming."""

__all__ = []
