"""Geospatial analytics on Spark: from raw GeoJSON feeds of taxis and places to proximity reports."""

__version__ = "0.1.0"
