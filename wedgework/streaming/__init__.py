"""Structured Streaming jobs that incrementally maintain stored graph metrics."""
