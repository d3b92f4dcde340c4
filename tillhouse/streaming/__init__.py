"""Structured Streaming jobs that incrementally update layers and summary tables as files arrive."""
