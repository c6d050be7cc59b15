"""Spatial queries: containment, proximity, neighbourhood analysis and overlay."""
