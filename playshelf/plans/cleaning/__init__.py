"""Conversion of detail service responses into typed records and the raw archive."""
