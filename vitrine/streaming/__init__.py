"""Structured Streaming versions of the response-log jobs."""
