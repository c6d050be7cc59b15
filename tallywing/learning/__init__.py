"""ML models for category classification, ZIP community clustering and species presence."""
