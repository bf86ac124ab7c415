"""Stored graphs and metrics that are updated incrementally from batches of changes."""
