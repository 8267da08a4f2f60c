"""Structured Streaming jobs: the same operators as the batch reports, run continuously."""
