"""Structured Streaming versions of the log, metric and order-status jobs."""
