"""Structured Streaming session jobs."""
