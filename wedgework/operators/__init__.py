"""Metrics and transformations, implemented as functions that take a graph or DataFrame and return a DataFrame."""
