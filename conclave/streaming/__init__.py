"""Structured Streaming jobs that consume a stream of scoring requests."""
