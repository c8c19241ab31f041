"""App id catalog, fetch outcomes, and id selection for runs."""
