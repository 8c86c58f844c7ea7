"""Readers and writers for input tables, config files, snapshots, exports and stored tables."""
