"""Data sources and storage: inputs, landing folders and warehouse tables."""
