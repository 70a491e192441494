"""Structured Streaming jobs that incrementally update tables as files and feed messages arrive."""
