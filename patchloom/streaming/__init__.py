"""Structured Streaming jobs whose final output is independent of batching and arrival order."""
