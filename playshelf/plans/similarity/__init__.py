"""Precomputed similar-game lists and model evaluation based on them."""
