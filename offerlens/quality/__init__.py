"""Data-quality checks on configuration, runs and observation records."""
