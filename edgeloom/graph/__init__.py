"""Iterative algorithms on the stored graph."""
