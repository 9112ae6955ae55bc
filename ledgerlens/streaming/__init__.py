"""Structured Streaming jobs: stateful destination counts, live scoring, landing."""
