"""Structured Streaming jobs that incrementally update tables from the live feeds."""
