"""Column functions: JSON fields, event times, seeded draws, lookups."""
