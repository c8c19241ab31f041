"""Current-state and historical queries on the versioned table."""
