"""Continuous jobs: the same operators as batch, run by Structured Streaming."""
