"""Reusable DataFrame transformations. None assumes a small number of rows per key."""
