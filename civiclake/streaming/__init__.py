"""Structured Streaming variant of the daily load."""

__all__ = []
