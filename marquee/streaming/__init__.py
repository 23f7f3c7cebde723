"""Structured Streaming versions of the viewing jobs."""
