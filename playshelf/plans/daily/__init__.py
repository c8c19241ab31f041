"""The daily pipeline, from catalog ingestion to the merge into the versioned table."""
