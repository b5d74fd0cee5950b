"""Structured Streaming versions of the summaries and latest-value tables."""
