"""Column expressions: counts, text parsing and geometry."""
