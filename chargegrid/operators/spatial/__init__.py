"""Spatial joins and graph operations built from equi-joins and aggregations."""
