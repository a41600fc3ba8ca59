"""Structured Streaming jobs that keep stored feature tables current."""
