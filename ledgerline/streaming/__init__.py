"""Structured Streaming jobs: validation, counts and loads as files arrive."""
