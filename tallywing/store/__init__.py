"""Sightings store maintenance: corrections, materialized aggregates, recoding and data layout."""
