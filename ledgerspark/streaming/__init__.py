"""Structured Streaming forms of the threshold, returns, rate and delivery jobs."""
