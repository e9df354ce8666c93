"""Structured Streaming jobs: running statistics, feed staging and request scoring."""
