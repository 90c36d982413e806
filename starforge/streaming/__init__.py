"""Structured Streaming versions of the landing and loading jobs."""
