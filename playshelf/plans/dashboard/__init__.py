"""Aggregates of the current catalog."""
