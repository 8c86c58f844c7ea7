"""Head-to-head comparisons between our platform and its rivals."""
