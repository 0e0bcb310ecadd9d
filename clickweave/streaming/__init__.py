"""Structured Streaming jobs: the live counterparts of the batch operators."""
