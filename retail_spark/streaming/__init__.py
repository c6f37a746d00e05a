"""Structured Streaming versions of the feed-driven jobs."""
