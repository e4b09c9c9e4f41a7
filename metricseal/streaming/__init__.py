"""Structured Streaming upkeep of the daily usage fact."""
