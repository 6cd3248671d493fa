"""Approximate queries with known error: sketches, weighted sampling and nearest neighbours."""
