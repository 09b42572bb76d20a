"""Tests for the corpus operators. All text in these tests is synthetic."""
