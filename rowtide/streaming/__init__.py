"""Structured Streaming jobs for change feeds and their consumers."""
