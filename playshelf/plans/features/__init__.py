"""Game text features, their TF-IDF model, and the clusters and embeddings derived from it."""
