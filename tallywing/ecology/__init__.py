"""Analyses of species and communities: ranges, trends and co-occurrence."""
