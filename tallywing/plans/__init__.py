"""Query plan utilities: staged intermediate tables and size-aware, skew-safe joins."""
