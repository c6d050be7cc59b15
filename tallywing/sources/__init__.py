"""Readers and writers for tables, CSV exports, shapefiles, GeoJSON and versioned outputs."""
