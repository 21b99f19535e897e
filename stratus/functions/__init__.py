"""Column expressions: time parsing and zones, seasons, plausibility rules."""
