"""Versioned game-catalog warehouse and content-based recommender on Apache Spark."""
