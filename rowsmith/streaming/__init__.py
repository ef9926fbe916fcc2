"""Structured Streaming jobs that keep targets current as new files land."""
