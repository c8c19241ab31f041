"""Tests for the training-data operators, using brute-force references, round trips and held-out rows."""
