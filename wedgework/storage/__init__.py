"""Persist intermediate results to storage shared by all executors."""
