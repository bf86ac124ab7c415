"""Readers, writers and generators of edge lists and clustering profiles."""
