"""Structured Streaming versions of the counts and of the copy job."""
