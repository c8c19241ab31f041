"""On-demand recommendations of similar games."""
