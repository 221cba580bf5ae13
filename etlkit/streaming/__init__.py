"""Incremental jobs over delivered files with Structured Streaming."""
