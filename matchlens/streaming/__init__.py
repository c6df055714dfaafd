"""Structured Streaming jobs that keep per-match tables current."""
