"""Structured Streaming jobs: the star load, the relay and running aggregates."""
