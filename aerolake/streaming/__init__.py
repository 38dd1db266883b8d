"""Structured Streaming jobs: the live poll feed and newly landed flight files."""
