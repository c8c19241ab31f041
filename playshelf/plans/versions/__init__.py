"""SCD Type 2 merges and maintenance for the versioned table."""
