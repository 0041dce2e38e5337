"""Structured Streaming jobs that incrementally update tables as meter lines arrive."""
