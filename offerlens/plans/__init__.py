"""Run planning: the planned and remaining visits for each run."""
