"""Structured Streaming jobs that incrementally update tables as activity files arrive."""
