"""Structured Streaming jobs over the topic: cold-path load, live rollups, batching, delivery."""
