"""Structured Streaming jobs: land arriving submission rows and keep adoption figures current."""
