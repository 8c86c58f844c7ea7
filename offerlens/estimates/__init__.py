"""Sketch-based estimates that use a single scan and a shuffle size independent of data volume."""
