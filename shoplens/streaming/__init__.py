"""Structured Streaming jobs that incrementally update tables as user files arrive."""
