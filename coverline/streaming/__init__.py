"""Structured Streaming queries that incrementally update tables as new files arrive."""
