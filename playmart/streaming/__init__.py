"""Structured Streaming versions of the staging, fact and report jobs."""
