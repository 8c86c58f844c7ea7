"""Executive briefing tables for the management presentation."""
