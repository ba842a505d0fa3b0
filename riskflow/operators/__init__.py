"""DataFrame-to-DataFrame operators; column names, seeds and the clock are parameters."""
