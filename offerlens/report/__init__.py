"""The market report: headline KPIs, five findings and seven chart tables."""
