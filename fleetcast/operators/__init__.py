"""Reusable per-machine time-series and event-log operators."""
