"""Structured Streaming versions of the raw-layer and sales jobs."""
