"""Spatial and temporal analytics on incidents and the relationship between calls and crimes."""
