"""Continuous versions of the load, clean and report jobs (Structured Streaming)."""
