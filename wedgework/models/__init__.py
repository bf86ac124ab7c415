"""Models trained on the triangle structure of a graph."""
